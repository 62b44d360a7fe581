"""A log of keyed rows in shared storage that stays cheap to look up, however many batches it took."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.streaming.common import list_committed, remove_written, write_new

#: Rows in a part at most, about.
ROWS_PER_PART = 200_000
#: Runs of similar size that are merged into one.
MERGE_RUNS = 8


@dataclass(frozen=True)
class Run:
    """The rows of the batches from ``first`` to ``last``, in parts by the hash of their keys."""

    first: int
    last: int
    rows: int
    parts: int
    written: int
    path: str

    @classmethod
    def parse(cls, path: str) -> "Run":
        return cls(*map(int, path.rsplit("run=", 1)[1].split("_")), path)


class KeyedLog:
    """Rows by key, in runs of one or more batches.

    Each batch adds a run, and runs of similar size are merged, so their number grows
    with the logarithm of the batches and a row is rewritten as rarely. A lookup reads of each run
    only the parts that can hold the wanted keys. Runs are never changed: a merged one counts as soon as it is
    complete and hides those it was made of, so a merge that fails leaves the log as it was.

    ``combine`` reduces the rows of merged runs, for example to the latest of each key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, combine: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, schema
        self.combine = combine or (lambda rows: rows)

    def runs(self, before: int | None = None) -> list[Run]:
        """The runs that count, in order; of two over the same batches the wider, then the later one."""
        live: list[Run] = []
        for run in sorted(map(Run.parse, list_committed(self.spark, self.path, "run=")), key=lambda r: (r.first, -r.last, -r.written)):
            if (before is None or run.last < before) and (not live or run.first > live[-1].last):
                live.append(run)
        return live

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")

    def _write(self, rows: DataFrame, first: int, last: int, count: int) -> None:
        parts = max(1, -(-count // ROWS_PER_PART))
        dealt = rows.withColumn("part", self._part(parts)).repartition(parts, "part")
        write_new(dealt, f"{self.path}/run={first}_{last}_{count}_{parts}_{time.time_ns()}", "part")

    def _read(self, runs: list[Run], parts: dict[int, list[int]] | None = None) -> DataFrame:
        def rows(run: Run) -> DataFrame:
            found = self.spark.read.schema(self.schema + ", part int").parquet(run.path)
            return (found if parts is None else found.where(F.col("part").isin(parts[run.parts]))).drop("part")
        return reduce(DataFrame.unionByName, map(rows, runs)) if runs else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows."""
        return self._read(self.runs())

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """The rows of batches before ``before`` whose keys may be in ``wanted``, and always those whose keys are."""
        runs = self.runs(before)
        kinds = sorted({r.parts for r in runs})
        found = wanted.agg(*[F.collect_set(self._part(n)) for n in kinds]).first() if kinds else ()  # a run has few parts
        return self._read(runs, dict(zip(kinds, found, strict=True)))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch's rows; a repeated batch takes the place of its first attempt. Earlier runs are merged first if they are many."""
        self.merge(before=batch_id)
        rows = rows.persist()
        self._write(rows, batch_id, batch_id, rows.count())
        rows.unpersist()

    def merge(self, before: int | None = None) -> None:
        """Merge the latest runs if at least ``MERGE_RUNS`` of them are of similar size."""
        runs = self.runs(before)
        size, start = 0, len(runs)
        while start and runs[start - 1].rows <= max(2 * size, 1000):
            start -= 1
            size += runs[start].rows
        if len(runs) - start >= MERGE_RUNS:
            self._merge(runs[start:])

    def compact(self) -> str | None:
        """Merge all runs into one. Returns its path, or None without runs."""
        runs = self.runs()
        if len(runs) > 1:
            self._merge(runs)
        return self.runs()[0].path if runs else None

    def _merge(self, old: list[Run]) -> None:
        self._write(self.combine(self._read(old)), old[0].first, old[-1].last, sum(r.rows for r in old))
        remove_written(self.spark, [r.path for r in old])
