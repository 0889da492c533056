"""The file-backed pipeline end to end: dropped files, topic, landing, event table, refresh."""

import os

from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import marts, parse
from shoptrail.plans import refresh, storage
from shoptrail.session import fresh_folder, unique_name
from shoptrail.sources import topic
from shoptrail.streaming import ingest, landing

# Raw event lines, made up for this test: two history files, an in-progress
# copy that must be skipped, and a live-log segment; some lines are faulty.
FILES = {
    "behavior_hist_000_00000.csv": ["1,10,100,pv,1511568000", "2,10,100,pv,1511571600", "", "2,20,100,cart,1511571601"],
    "behavior_hist_000_00001.csv": ["﻿3,20,200,pv,1511654400", "x,20,200,pv,1511654401", "4,30,200,buy,1.5"],
    "behavior_hist_000_00002.csv.tmp": ["9,90,900,pv,1511568000"],
    "user_behavior.log.000.00001": ["5,30,200,pv,1511654402", "5,30,200,pv,1511654402", "6,10,100,fav,1511740800\r", "  "],
}


def _drop(folder):
    os.makedirs(folder, exist_ok=True)
    for i, (name, lines) in enumerate(FILES.items()):
        path = os.path.join(folder, name)
        with open(path, "wb") as fh:
            fh.write("".join(s + "\n" for s in lines).encode("utf-8"))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_files_to_marts(spark):
    root = fresh_folder(spark, "test-pipeline")
    drop = f"{root}/drop"
    _drop(drop.replace("file:", ""))

    # Ingest: spool files (blank lines dropped) and the live log (all lines) into the topic.
    ingest.publish_to_record_store(ingest.ingest_lines(spark, drop), f"{root}/topic", f"{root}/ckpt/ingest")
    records = spark.read.parquet(f"{root}/topic")
    published = sorted(r.line for r in records.collect())
    expected = sorted([s for n, ls in FILES.items() if not n.endswith(".tmp") and "user_behavior.log" not in n
                       for s in ls if s.strip(" \t\r\n\x0b\x0c")] + FILES["user_behavior.log.000.00001"])
    assert published == expected
    assert records.select("topic_partition", "record_offset").distinct().count() == len(expected)

    assert records.where("key is not null").count() == 0
    names = {(r.value, r.filename) for r in ingest.published_lines(spark, f"{root}/topic").collect()}
    assert names == {(s, None if "user_behavior.log" in n else n) for n, ls in FILES.items() for s in ls if s in expected}

    # Land: datable lines under dt= folders, the rest in the routing log with a reason.
    store = landing.LandingStore(f"{root}/landing")
    landing.land_topic(topic.subscribe_records(spark, f"{root}/topic", file_glob="*.parquet"), store)
    landed = landing.read_landed_text(spark, store.landed)
    quarantined = landing.quarantine_table(spark, store)
    assert landed.count() + quarantined.count() == len(expected)
    assert {r.reason for r in quarantined.collect()} == {"too_few_fields", "bad_timestamp"}

    # Type the landed text, lay it out by day and refresh the marts from it.
    events = parse.parse_landed_text(landed).withColumn("landed_at", F.current_timestamp())
    events = events.select(*schema.LANDED_EVENT.fieldNames())
    table_root = f"{root}/events"
    storage.land_event_table(events, table_root)
    name = unique_name("ev")
    storage.register_event_table(spark, name, table_root, events)
    wh = refresh.Warehouse(f"{root}/marts", unique_name("m") + "_")
    refresh.refresh_all(spark, name, wh).collect()

    direct = marts.daily_stats(events)
    assert sorted(spark.table(wh.table("daily_stats")).select(*direct.columns).collect()) == sorted(direct.collect())
    daily = {r.dt: (r.pv, r.uv, r.pv_count) for r in direct.collect()}
    # The BOM and "x" lines have NULL users (not integers) but still count as views.
    assert daily["2017-11-26"] == (4, 1, 4)
    assert daily["2017-11-25"] == (3, 2, 2)
