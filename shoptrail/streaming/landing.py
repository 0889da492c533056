"""Landing: append topic lines unchanged under the UTC date of their event time.

Two checkpointed queries read the same topic:

* the landing query writes each datable line, unchanged, as text under
  ``<root>/dt=<yyyy-MM-dd>/``, through the exactly-once file sink (a restart
  neither loses nor repeats a line). A file is rolled at every trigger
  (60 s by default) and after 10,000 lines.
* the routing query keeps one row per record with its day or the reason it
  could not be dated (``too_few_fields``, ``bad_timestamp``). Its undatable rows
  are the quarantine table, so no line is ever lost silently.

Landed text is read back whole-file (files are capped at 10,000 lines), which
keeps every byte of each line, a leading byte-order mark included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.parse import route_by_event_date
from shoptrail.streaming.sinks import run_to_end

ROLL_INTERVAL = "60 seconds"
ROLL_LINES = 10_000
RECORD_KEYS = ("topic_partition", "record_offset")


@dataclass(frozen=True)
class LandingStore:
    """Folders of one landing job."""

    root: str

    @property
    def landed(self) -> str:
        return f"{self.root.rstrip('/')}/landed"

    @property
    def routing(self) -> str:
        return f"{self.root.rstrip('/')}/routing"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def start_land_by_event_date(lines: DataFrame, landed_root: str, checkpoint: str, trigger: dict | None = None,
                             max_lines_per_file: int = ROLL_LINES):
    """Append (value, dt) rows with a non-NULL dt as text under ``dt=`` folders; returns the query."""
    writer = (
        lines.where(F.col("dt").isNotNull()).select("value", "dt")
        .writeStream.format("text").partitionBy("dt")
        .option("path", landed_root).option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(max_lines_per_file))
    )
    return writer.trigger(**(trigger or {"processingTime": ROLL_INTERVAL})).start()


def start_routing_log(routed: DataFrame, routing_root: str, checkpoint: str, trigger: dict | None = None):
    """Append every record's routing decision (keys, value, dt, reason) as Parquet; returns the query."""
    writer = (
        routed.writeStream.format("parquet")
        .option("path", routing_root).option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": ROLL_INTERVAL})).start()


def land_topic(records: DataFrame, store: LandingStore, trigger: dict | None = None) -> None:
    """Run landing and routing over a topic stream (``value`` plus record keys) until the input is drained.

    With the default trigger everything available now is processed and the
    queries stop; pass a processing-time trigger to run continuously.
    """
    routed = route_by_event_date(records, line_col="value", keep=RECORD_KEYS)
    once = trigger or {"availableNow": True}
    queries = [
        start_land_by_event_date(routed, store.landed, store.checkpoint("landing"), once),
        start_routing_log(routed, store.routing, store.checkpoint("routing"), once),
    ]
    if trigger is None:
        for q in queries:
            run_to_end(q)


def lines_of(files: DataFrame, *keep: str) -> DataFrame:
    """The lines of whole text files (``value`` and columns to ``keep``), every byte but the line feeds unchanged."""
    text = F.col("value")
    # A final line feed ends the last line rather than starting an empty one.
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    lines = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(F.explode(lines).alias("value"), *keep)


def read_landed_text(spark: SparkSession, landed_root: str) -> DataFrame:
    """Landed lines read back from ``dt=`` folders: (value, dt), dt as text, lines unchanged.

    Only files committed by the landing query are read (its sink log is honoured).
    """
    return lines_of(spark.read.schema("value string, dt string").text(landed_root, wholetext=True), "dt")


def routing_log(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Every routed record: topic_partition, record_offset, value, dt, reason."""
    return spark.read.parquet(store.routing).select(*RECORD_KEYS, "value", "dt", "reason")


def quarantine_table(spark: SparkSession, store: LandingStore) -> DataFrame:
    """Records that could not be dated, with the reason."""
    return routing_log(spark, store).where(F.col("reason").isNotNull()).drop("dt")
