"""Merge the many small files that landing leaves in each day's folder into few large ones.

Landing goes on appending small text files; they are never touched. A run of
``compact`` writes the days that have new ones to a folder of its own, as few
files, and then appends one record that makes this folder count. The record is a
single file, so it is there or not: after a run that breaks off, readers see
exactly what they saw before. They take each day's merged files and the small ones
that landed since.

A run also notes which small files went into the merged ones. So these may be
removed later, and no line counts twice as long as they are there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.streaming.landing import lines_of
from shoptrail.streaming.sinks import read_written

#: The size at which landing rolls a file.
ROLL_BYTES = 128 << 20

_DAYS = "dt string, path string"
_SMALL_FILES = "dt string, file string"
_LINES = "file string, value string, dt string"


@dataclass(frozen=True)
class LandedDays:
    """Landed lines by day: ``landed`` is what landing appends to, ``merged`` a folder for merged days."""

    landed: str
    merged: str

    def _newest_run(self, spark: SparkSession) -> tuple[int, str | None]:
        """Number and folder of the last finished run."""
        row = read_written(spark, f"{self.merged}/finished", "run int, folder string").orderBy(F.desc("run"), "folder").first()
        return (row.run, row.folder) if row else (0, None)

    def _noted(self, spark: SparkSession, run: str | None, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{run}/{name}") if run else spark.createDataFrame([], schema)

    def _small_files(self, spark: SparkSession, run: str | None) -> DataFrame:
        """Whole small files that a run has not merged yet: file, value, dt."""
        files = spark.read.schema("value string, dt string").text(self.landed, wholetext=True)
        return files.select(F.col("_metadata.file_name").alias("file"), "value", "dt", F.col("_metadata.file_size").alias("size")).join(
            self._noted(spark, run, "small-files", _SMALL_FILES), ["dt", "file"], "left_anti")

    def _merged_files(self, spark: SparkSession, days: DataFrame) -> DataFrame:
        """Whole merged files of some ``days`` (dt, path), of which there is one row each: file, value, dt."""
        paths = [row.path for row in days.collect()]
        if not paths:
            return spark.createDataFrame([], _LINES + ", size long")
        files = spark.read.schema("value string").option("recursiveFileLookup", "true").text(paths, wholetext=True)
        path = F.col("_metadata.file_path")
        return files.select(path.alias("file"), "value", F.regexp_extract(path, "/dt=([^/]*)/", 1).alias("dt"), F.col("_metadata.file_size").alias("size"))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Every landed line once, unchanged, merged or not: value, dt."""
        _, run = self._newest_run(spark)
        files = self._merged_files(spark, self._noted(spark, run, "days", _DAYS)).unionByName(self._small_files(spark, run))
        return lines_of(files, "dt")

    def describe(self, spark: SparkSession) -> DataFrame:
        """What the merged days hold: dt, n_lines, n_bytes (line feeds included), n_files."""
        _, run = self._newest_run(spark)
        lines = lines_of(self._merged_files(spark, self._noted(spark, run, "days", _DAYS)), "dt", "file")
        by_file = lines.groupBy("dt", "file").agg(F.count("*").alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"))
        return by_file.groupBy("dt").agg(
            F.sum("n").alias("n_lines"), F.sum("bytes").alias("n_bytes"), F.count("*").alias("n_files"))

    def compact(self, spark: SparkSession, size: int = ROLL_BYTES) -> None:
        """Merge the days with small files into files of about ``size`` bytes; without any, do nothing.

        Files are read whole, so ``size`` should stay well below two gigabytes.
        """
        number, last = self._newest_run(spark)
        small, days = self._small_files(spark, last), self._noted(spark, last, "days", _DAYS)
        changed = [row.dt for row in small.select("dt").distinct().collect()]
        if not changed:
            return
        files = self._merged_files(spark, days.where(F.col("dt").isin(changed))).unionByName(small)
        parts = files.groupBy("dt").agg(F.ceil(F.sum("size") / size).cast("int").alias("parts"))
        self._replace(spark, number, last, small, changed, lines_of(files, "dt"), parts)

    def restore(self, spark: SparkSession, expected: DataFrame, size: int = ROLL_BYTES) -> DataFrame:
        """Make every day hold exactly the ``expected`` lines (value, dt), repeats included.

        Returns what each expected day held before: dt, expected_lines, landed_lines,
        missing_lines, surplus_lines. Lines are told apart by every character, and equal
        ones by their number. Only days that differ are written, and they all change at
        once, when the run has finished. Files that land meanwhile stay; the next run
        finds what they hold too often.
        """
        number, last = self._newest_run(spark)
        small = self._small_files(spark, last)
        held = lines_of(self._merged_files(spark, self._noted(spark, last, "days", _DAYS)).unionByName(small), "dt")
        both = expected.select("dt", "value", F.lit(1).alias("due"), F.lit(0).alias("held")).unionByName(
            held.select("dt", "value", F.lit(0).alias("due"), F.lit(1).alias("held")))
        copies = both.groupBy("dt", "value").agg(F.sum("due").alias("due"), F.sum("held").alias("held"))
        missing, surplus = F.greatest(F.col("due") - F.col("held"), F.lit(0)), F.greatest(F.col("held") - F.col("due"), F.lit(0))
        days = copies.groupBy("dt").agg(
            F.sum("due").alias("expected_lines"), F.sum("held").alias("landed_lines"),
            F.sum(missing).alias("missing_lines"), F.sum(surplus).alias("surplus_lines"),
            F.ceil(F.sum(F.col("due") * (F.octet_length("value") + 1)) / size).cast("int").alias("parts"))
        found = spark.createDataFrame(days.collect(), days.schema)  # one row for each day
        wrong = [row.dt for row in found.where("missing_lines + surplus_lines > 0").collect()]
        if wrong:
            lines = expected.select("value", "dt").where(F.col("dt").isin(wrong))
            self._replace(spark, number, last, small, wrong, lines, found.select("dt", "parts"))
        return found.where("expected_lines > 0").drop("parts")

    def _replace(self, spark: SparkSession, number: int, last: str | None, small: DataFrame, changed: list[str],
                 lines: DataFrame, parts: DataFrame) -> None:
        """Let ``lines`` (value, dt) stand for the last run's and the ``small`` files of the ``changed`` days.

        Each day becomes its number of files in ``parts`` (dt, parts), none if that is 0.
        """
        days = self._noted(spark, last, "days", _DAYS)
        # One row for each day. A day's lines are dealt to its parts in turn, and each part becomes one file.
        dealt = lines.join(F.broadcast(parts), "dt").withColumn("part", F.monotonically_increasing_id() % F.col("parts"))

        run = f"{self.merged}/run-{uuid.uuid4().hex}"
        dealt.select("value", "dt", "part").repartition("dt", "part").write.partitionBy("dt", "part").text(f"{run}/lines")
        filled = [row.dt for row in parts.where("parts > 0").collect()]
        merged = spark.createDataFrame([(dt, f"{run}/lines/dt={dt}") for dt in changed if dt in filled], _DAYS)
        days.where(~F.col("dt").isin(changed)).unionByName(merged).write.parquet(f"{run}/days")
        replaced = small.where(F.col("dt").isin(changed)).select("dt", "file")
        self._noted(spark, last, "small-files", _SMALL_FILES).unionByName(replaced).write.parquet(f"{run}/small-files")
        self._finish(spark, number + 1, run)

    def _finish(self, spark: SparkSession, number: int, run: str) -> None:
        """From here on the run counts."""
        spark.createDataFrame([(number, run)], "run int, folder string").coalesce(1).write.mode("append").parquet(f"{self.merged}/finished")
