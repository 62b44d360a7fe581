import pytest
from pyspark.sql import functions as F

from pulsegrid.functions import text as X
from pulsegrid.operators import warehouse as W
from pulsegrid.schemas import EVENT_FIELDS, WAREHOUSE_COLUMNS, WAREHOUSE_WIDTHS
from pulsegrid.sources.tables import read_table
from tests import brute


def lines_frame(spark, datas):
    return spark.createDataFrame([(i, "raw/2026/03/02/00/f.gz", i + 1, bytearray(d)) for i, d in enumerate(datas)],
                                 "line_id long, file_key string, line_no int, data binary")


def test_repair_matches_per_byte_reference(spark, odd_dir):
    lines = read_table(spark, odd_dir, "archive_lines")
    # Made-up byte strings for the test, deliberately broken UTF-8.
    crafted = lines_frame(spark, [b"A\xff\xc3", b"ok \xe2\x82 z \xed\xa0\x80 \xc3\xa9", b"\xc0\xaf\xf8", b"",
                                  "café 中 \U0001F600".encode(), b"\xf0\x9f\x98"])
    for frame in (lines, crafted):
        datas = {r["line_id"]: bytes(r["data"]) for r in frame.collect()}
        for r in W.repair_invalid_utf8(frame).collect():
            assert r["text"] == brute.utf8_repair(datas[r["line_id"]])
            assert len(r["text"].encode()) == len(datas[r["line_id"]])
            assert r["repaired"] == (brute.utf8_repair(datas[r["line_id"]]).encode() != datas[r["line_id"]])


def test_split_matches_python_decoder(spark, odd_dir):
    lines = read_table(spark, odd_dir, "archive_lines")
    texts = {r["line_id"]: r["text"] for r in W.repair_invalid_utf8(lines).collect()}
    got = {}
    for r in W.split_concatenated_records(W.repair_invalid_utf8(lines)).collect():
        got.setdefault(r["line_id"], {})[r["object_no"]] = r["object_text"]
    bad = {r["line_id"] for r in W.unsplittable_lines(W.repair_invalid_utf8(lines)).collect()}
    for lid, text in texts.items():
        objs = brute.split_objects(text)
        if objs is None:
            assert lid in bad and lid not in got
        elif not objs:
            assert lid not in bad and lid not in got
        else:
            assert [got[lid][i + 1] for i in range(len(objs))] == objs


def test_split_edge_lines(spark):
    # Made-up archive lines for the test.
    datas = [b'{"a":"}{"}{"b":{"c":[1,{"d":2}]}}', b'  {"a":1}  {"b":2} ', b'{"a":1', b'   ', b'',
             b'{"a":1}x', b'{"a":"x\\"}{"}', b'[1]{"a":1}']
    texts = W.repair_invalid_utf8(lines_frame(spark, datas))
    got = {}
    for r in W.split_concatenated_records(texts).collect():
        got.setdefault(r["line_id"], []).append(r["object_text"])
    assert got == {0: ['{"a":"}{"}', '{"b":{"c":[1,{"d":2}]}}'], 1: ['{"a":1}', '{"b":2}'],
                   6: ['{"a":"x\\"}{"}']}
    assert sorted(r[0] for r in W.unsplittable_lines(texts).collect()) == [2, 5, 7]


def test_load_matches_python_reference(spark, odd_dir):
    lines = read_table(spark, odd_dir, "archive_lines")
    got = {(r["line_id"], r["object_no"]): r.asDict() for r in W.json_gzip_load(lines).collect()}
    expected = {}
    for r in lines.collect():
        objs = brute.split_objects(brute.utf8_repair(bytes(r["data"])))
        for i, obj in enumerate(objs or []):
            pairs = brute.loads_pairs(obj)
            row = {}
            for c in WAREHOUSE_COLUMNS:
                vals = [v for k, v in pairs if k.lower() == c.lower()]
                v = brute.json_text(vals[-1]) if vals else None
                row[c] = brute.truncate_bytes(brute.trim_trailing(v), WAREHOUSE_WIDTHS[c])
            expected[(r["line_id"], i + 1)] = row
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert {c: got[key][c] for c in WAREHOUSE_COLUMNS} == row, key


def test_trim_and_truncate_columns(spark):
    # Made-up values for the test.
    values = ["abc \t\n", " lead", "only   ", " nbsp ", "a" * 63 + "é", "x" * 62 + "中" + " ",
              None, "\t"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    trimmed = [r[0] for r in frame.select(X.trim_trailing_blanks(F.col("v"))).collect()]
    assert trimmed == [brute.trim_trailing(v) for v in values]
    cut = [r[0] for r in frame.select(X.truncate_utf8(F.col("v"), 64)).collect()]
    assert cut == [brute.truncate_bytes(v, 64) for v in values]


def test_event_table_null_check_rejects_and_ext(spark, scratch, odd_dir):
    lines = read_table(spark, odd_dir, "archive_lines")
    loaded = W.json_gzip_load(lines)
    table = "t_" + scratch.rsplit("-", 1)[-1]
    W.create_event_table(spark, table, scratch + "/table")
    with pytest.raises(W.NullRequiredError):
        W.append_events(spark, table, loaded)
    assert spark.table(table).count() == 0
    W.append_events(spark, table, loaded.drop("ext"), rejects_path=scratch + "/rejects",
                    bad_lines=W.unsplittable_lines(W.repair_invalid_utf8(lines)))
    good = loaded.dropna(subset=list(EVENT_FIELDS))
    assert sorted(spark.table(table).collect()) == sorted(good.select(*EVENT_FIELDS).collect())
    rejects = spark.read.parquet(scratch + "/rejects")
    assert rejects.where("reason = 'null_required'").count() == loaded.count() - good.count()
    W.add_ext_column(spark, table)
    with pytest.raises(Exception):
        W.add_ext_column(spark, table)
    W.append_events(spark, table, good, rejects_path=scratch + "/rejects")
    after = spark.table(table)
    assert after.columns == list(EVENT_FIELDS) + ["ext"]
    assert after.where("ext is null").count() >= good.count()


def test_parquet_append_by_position(spark, scratch):
    rows = [tuple(f"{c}{i}" for c in EVENT_FIELDS) for i in range(3)]
    spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(7))).write.parquet(scratch + "/in")
    spark.createDataFrame([("a", "b")], "x string, y string").write.parquet(scratch + "/narrow")
    table = "p_" + scratch.rsplit("-", 1)[-1]
    W.create_event_table(spark, table, scratch + "/table")
    W.append_parquet_by_position(spark, table, scratch + "/in")
    with pytest.raises(ValueError):
        W.append_parquet_by_position(spark, table, scratch + "/narrow")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(rows)


def test_error_count_is_exact_match_after_cleansing(spark):
    frame = spark.createDataFrame([("a", "[error]"), ("a", "[error]"), ("b", "[ERROR]"), ("b", " [error]"),
                                   ("c", "[error] x"), (None, "[error]")], "action string, errorMsg string")
    got = {r["action"]: r["error_count"] for r in W.error_count_by_action(frame).collect()}
    assert got == {"a": 2, None: 1}


def test_load_archive_quarantine_and_table(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "archive_lines")
    table = "l_" + scratch.rsplit("-", 1)[-1]
    W.create_event_table(spark, table, scratch + "/table")
    W.add_ext_column(spark, table)
    W.load_archive(spark, table, lines, scratch + "/rejects")
    loaded = W.json_gzip_load(lines)
    assert sorted(spark.read.parquet(scratch + "/rejects").collect(), key=str) == \
        sorted(W.warehouse_load_rejects(lines).collect(), key=str)
    good = loaded.dropna(subset=list(EVENT_FIELDS)).select(*EVENT_FIELDS, "ext")
    assert sorted(spark.table(table).collect(), key=str) == sorted(good.collect(), key=str)
