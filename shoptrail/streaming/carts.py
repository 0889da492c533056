"""Find products left in a cart while the live stream runs, so that their users can be reminded.

Putting a product into the cart counts as abandoned when its user neither buys it nor
puts it into the cart again within a waiting time. The clock is the records' arrival
time: it stands where the topic partition that is furthest behind has been read to. So a
product is reported only once everything about it within the waiting time has been read,
however the partitions are read and wherever micro-batches end.

Events are kept until their waiting time is over. Each micro-batch writes what is still
waiting beside what the one before it left, and these two folders take turns. So the
state does not grow, and a replayed micro-batch starts from the same state again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.params import require_positive
from shoptrail.operators.parse import parse_event_lines
from shoptrail.streaming.sinks import BatchTable, run_stream, run_to_end

WAIT = 1800

_WAITING = "user_id bigint, product_id bigint, at timestamp, bought boolean"
_READ_TO = "topic_partition int, read_to timestamp, upto int"
_FOUND = "user_id bigint, product_id bigint, carted_at timestamp, remind_at timestamp"


def abandoned_carts(events: DataFrame, wait: int = WAIT) -> DataFrame:
    """Cart events that nothing followed within ``wait`` seconds: user_id, product_id, carted_at, remind_at.

    ``events`` has one row per user, product and time ``at`` with a cart or buy event;
    ``bought`` tells whether there was a buy.
    """
    after = F.lead("at").over(Window.partitionBy("user_id", "product_id").orderBy("at"))
    remind_at = F.col("at") + F.make_dt_interval(secs=F.lit(wait))
    return events.withColumn("after", after).where(~F.col("bought") & (F.col("after").isNull() | (F.col("after") > remind_at))).select(
        "user_id", "product_id", F.col("at").alias("carted_at"), remind_at.alias("remind_at"))


def _folded(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "product_id", "at").agg(F.bool_or("bought").alias("bought"))


@dataclass(frozen=True)
class CartStore:
    """What the job keeps under ``root``: the carts found so far and the events still waiting."""

    root: str
    wait: int = WAIT

    @property
    def found(self) -> BatchTable:
        return BatchTable(f"{self.root}/found")

    def _state(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """What micro-batch ``batch_id`` left; nothing before the first one."""
        return spark.createDataFrame([], schema) if batch_id < 0 else spark.read.schema(schema).parquet(f"{self.root}/{name}-{batch_id % 2}")

    def _keep(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}-{batch_id % 2}")

    def add(self, records: DataFrame, batch_id: int, topic_partitions: int) -> None:
        """Take in one micro-batch of topic records and store the carts whose waiting time it ends."""
        spark = records.sparkSession
        news = records.groupBy("topic_partition").agg(F.max("arrival_ts").alias("read_to"))
        before = self._state(spark, "read-to", batch_id - 1, _READ_TO).drop("upto")
        read_to = before.unionByName(news).groupBy("topic_partition").agg(F.max("read_to").alias("read_to"))
        self._keep(read_to.withColumn("upto", F.lit(batch_id)), "read-to", batch_id)
        clock = self._state(spark, "read-to", batch_id, _READ_TO).agg(F.min("read_to").alias("at"), F.count("*").alias("partitions"))
        # Until every partition has been read from, nothing is over.
        over = F.col("remind_at") < F.when(F.col("partitions") >= topic_partitions, F.col("clock.at"))
        clock = F.broadcast(clock.alias("clock"))  # one row

        parsed = parse_event_lines(records, line_col="value", keep=("arrival_ts",)).where(F.col("behavior").isin("cart", "buy"))
        events = _folded(self._state(spark, "waiting", batch_id - 1, _WAITING).unionByName(parsed.select(
            "user_id", "product_id", F.col("arrival_ts").alias("at"), (F.col("behavior") == "buy").alias("bought")))).persist()
        try:
            self.found.write(abandoned_carts(events, self.wait).join(clock, over).select("user_id", "product_id", "carted_at", "remind_at"), batch_id)
            ends = events.withColumn("remind_at", F.col("at") + F.make_dt_interval(secs=F.lit(self.wait)))
            self._keep(ends.join(clock, over, "left_anti").drop("remind_at"), "waiting", batch_id)
        finally:
            events.unpersist()

    def reminders(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """The abandoned carts found so far; with ``ended``, no more records come and the last waits run out too."""
        found = self.found.read(spark, _FOUND).drop("batch_id")
        if not ended:
            return found
        last = spark.read.schema(_READ_TO).parquet(f"{self.root}/read-to-*").agg(F.max("upto")).first()[0]
        return found.unionByName(abandoned_carts(self._state(spark, "waiting", -1 if last is None else last, _WAITING), self.wait))


def find_abandoned_carts(records: DataFrame, store: CartStore, checkpoint: str, topic_partitions: int,
                         trigger: dict | None = None) -> StreamingQuery:
    """Run the job over a topic stream of ``topic_partitions`` partitions; by default until it is drained.

    A partition that gets no records holds the clock, and with it all reminders.
    """
    require_positive(store.wait, "wait")
    query = run_stream(records, lambda batch, batch_id: store.add(batch, batch_id, topic_partitions), checkpoint, "append", trigger=trigger)
    if trigger is None:
        run_to_end(query)
    return query
