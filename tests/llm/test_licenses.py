from pulsegrid.llm.licence_texts import APACHE, BSD_2, BSD_3, GNU_HEADERS, MIT as MIT_TEXT
from pulsegrid.llm.licenses import NOTICES, file_licences

MIT, GPL, APACHE_NOTICE = NOTICES["MIT"], NOTICES["GPL-3.0"], NOTICES["Apache-2.0"]


def test_own_notice_then_nearest_directory(spark):
    rows = [("a/LICENSE", f"the text\n{MIT}\nmore of the text"), ("a/x.py", "the code"), ("a/b/c/y.py", "the code"), ("a/b/COPYING.txt", GPL.upper()),
            ("a/b/z.py", f"# {APACHE_NOTICE}\n" + "the code " * 20_000), ("a/b/bb/w.py", None), ("ab/v.py", "license to the version of the work"),
            ("top.py", ""), (None, MIT), (None, None), ("a/x.py", "the code"), ("c/NOTICE", "no known words"), ("c/u", "")]
    files = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "path string, text string, licence string, similarity double")
    found = sorted((str(r.path), str(r.licence), str(r.found_in)) for r in file_licences(files).collect())
    assert found == sorted([("a/LICENSE", "MIT", "file"), ("a/x.py", "MIT", "a"), ("a/x.py", "MIT", "a"), ("a/b/c/y.py", "GPL-3.0", "a/b"),
                            ("a/b/COPYING.txt", "GPL-3.0", "file"), ("a/b/z.py", "Apache-2.0", "file"), ("a/b/bb/w.py", "GPL-3.0", "a/b"),
                            ("ab/v.py", "None", "None"), ("top.py", "None", "None"), ("None", "MIT", "file"), ("None", "None", "None"),
                            ("c/NOTICE", "None", "None"), ("c/u", "None", "None")])
    assert file_licences(files.limit(0)).count() == 0


def test_every_notice_finds_itself(spark):
    files = spark.createDataFrame([(k, f"line\n{v}\nline") for k, v in NOTICES.items()], "path string, text string")
    assert all(r.licence == r.path and r.similarity > 0.99 for r in file_licences(files).collect())


def test_notice_in_most_files(spark):
    files = spark.range(2500).selectExpr("concat('d', id % 50, '/f', id) path", f"if(id % 5 < 3, 'code\n{MIT}\ncode', 'other code') text")
    assert file_licences(files).where("licence = 'MIT' and found_in = 'file'").count() == 1500


def test_full_texts_and_wrapped_headers(spark):
    owner = "Copyright (c) 2020 Some One\n\n"  # made up
    gnu = GNU_HEADERS[0].format("Lesser General Public License", "3").replace(" ", "\n * ", 9)
    texts = {"m/LICENSE": ("MIT", "MIT License\n\n" + owner + MIT_TEXT), "b2/LICENSE": ("BSD-2-Clause", owner + BSD_2), "b3/COPYING": ("BSD-3-Clause", owner + BSD_3),
             "g/LICENSE.txt": ("AGPL-3.0", "  GNU AFFERO GENERAL PUBLIC LICENSE\r\n  Version 3, 19 November 2007\r\n\r\n" + "and the long text " * 900),
             "x.c": ("LGPL-3.0", f"/* A program.\n *\n * {gnu}\n *\n */\nint main() {{}}"),
             "x.py": ("Apache-2.0", "#!/usr/bin/python\n#\n# " + APACHE.strip().replace("; ", ";\n# ").replace("\n", "\n# ") + "\nimport os\n" + "call(value)\n" * 200)}
    rows = [(k, v) for k, (_, v) in texts.items()] + [("m/code.py", "call(value)")]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {k: licence for k, (licence, _) in texts.items()} | {"m/code.py": "MIT"}
