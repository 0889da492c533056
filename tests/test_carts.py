"""Abandoned carts: no border of a micro-batch and no lagging partition changes them."""

import pytest
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.sources import topic
from shoptrail.streaming import carts

# (topic partition, arrival second, user, product, behaviour), made up for this test.
EVENTS = [
    (0, 0, 1, 1, "cart"),  # left
    (0, 0, 1, 2, "cart"), (1, 1800, 1, 2, "buy"),  # bought in time
    (0, 10, 1, 3, "cart"), (1, 1811, 1, 3, "buy"),  # bought too late
    (0, 20, 2, 1, "cart"), (1, 900, 2, 1, "cart"), (1, 900, 2, 1, "cart"),  # put in again: only the second time counts
    (0, 30, 3, 1, "cart"), (0, 30, 3, 1, "buy"),  # at once
    (0, 40, 4, 1, "pv"), (0, 40, 4, 1, "Cart"), (0, 40, 4, 1, "fav"),
    (0, 5000, 5, 1, "cart"), (1, 5100, 6, 1, "pv"),
]
LEFT = {(1, 1, 0), (1, 3, 10), (2, 1, 900), (5, 1, 5000)}


def _run(spark, root, batches):
    """Read the batches one by one, with a restart in between; returns what was found after each, and in the end."""
    store, seen, offset = carts.CartStore(f"{root}/carts"), [], 0
    for batch in batches:
        rows = [(p, offset + i, t, f"{u},{item},1,{b},{t}") for i, (p, t, u, item, b) in enumerate(batch)]
        offset += len(rows)
        records = spark.createDataFrame(rows, "topic_partition int, record_offset long, arrival_ts long, line string")
        records = records.withColumn("arrival_ts", F.timestamp_seconds("arrival_ts")).select(schema.TOPIC_RECORD.fieldNames())
        records.coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = topic.subscribe_records(spark, f"{root}/topic", file_glob="*.parquet")
        carts.find_abandoned_carts(stream, store, f"{root}/checkpoint", 2)
        seen.append(_rows(store.reminders(spark)))
    return seen, _rows(store.reminders(spark, ended=True))


def _rows(found):
    rows = found.select("user_id", "product_id", F.unix_seconds("carted_at"), F.unix_seconds("remind_at")).collect()
    assert all(r[3] == r[2] + 1800 for r in rows) and len(set(rows)) == len(rows)
    return {tuple(r[:3]) for r in rows}


@pytest.mark.parametrize("batches", [
    [EVENTS],
    [sorted(EVENTS, key=lambda e: e[1])[i:i + 5] for i in range(0, len(EVENTS), 5)],
    [[e for e in EVENTS if e[0] == 0], [e for e in EVENTS if e[0] == 1]],
    [[e for e in EVENTS if e[0] == 1], [e for e in EVENTS if e[0] == 0]],
])
def test_carts_are_the_same_however_the_topic_is_read(spark, scratch, batches):
    seen, found = _run(spark, scratch, batches)
    assert found == LEFT
    read = []
    for batch, so_far in zip(batches, seen):
        read += batch
        ends = [max((e[1] for e in read if e[0] == p), default=None) for p in (0, 1)]
        assert so_far == (set() if None in ends else {cart for cart in LEFT if cart[2] + 1800 < min(ends)})
