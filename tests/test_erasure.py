"""Users are erased from the landed events and the marts, also when a run breaks off."""

import pytest
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.plans import erasure, refresh, storage
from shoptrail.session import fresh_folder, unique_name

# (user, product, day); user 7 asks to be forgotten. Made up for this test.
ROWS = [(7, 1, "2017-12-01"), (7, 1, "2017-12-01"), (8, 1, "2017-12-01"), (8, 1, "2017-12-01"), (None, 2, "2017-12-01"),
        (7, 3, "2017-12-02"), (9, 3, "2017-12-03"), (7, 4, None), (9, 4, None)]
REPORT = {("2017-12-01", 2, 1, 3), ("2017-12-02", 1, 1, 0), (None, 1, 1, 1)}


@pytest.fixture()
def shop(spark):
    ev = spark.createDataFrame([(u, p, 1, "pv", 1512100000, dt, None) for u, p, dt in ROWS], schema.LANDED_EVENT)
    root, name = fresh_folder(spark, "test-landed"), unique_name("ev")
    storage.land_event_table(ev, root)
    storage.register_event_table(spark, name, root, ev)
    wh = refresh.Warehouse(fresh_folder(spark, "test-wh"), unique_name("m") + "_")
    refresh.refresh_all(spark, name, wh)
    return name, root, wh


def _state(spark, name, wh):
    events = sorted(map(repr, spark.table(name).select("user_id", "product_id", "dt").collect()))
    return events, {m: sorted(map(repr, spark.table(wh.table(m)).collect())) for m in refresh.MARTS}


@pytest.mark.parametrize("stop_at", [None, (storage, "overwrite_present_days"), (refresh, "replace_days"), (erasure, "_prepare")])
def test_no_trace_is_left(spark, shop, monkeypatch, stop_at):
    name, root, wh = shop
    users = spark.createDataFrame([(7,), (7,), (None,), (123,)], "user_id long")
    if stop_at:
        with monkeypatch.context() as broken:
            broken.setattr(*stop_at, lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                erasure.erase_users(spark, name, root, wh, users)
    assert {tuple(r) for r in erasure.erase_users(spark, name, root, wh, users).collect()} == REPORT
    events, marts = _state(spark, name, wh)
    assert len(events) == 5 and not any("user_id=7" in e for e in events)
    full = refresh.Warehouse(fresh_folder(spark, "test-wh"), unique_name("m") + "_")
    refresh.refresh_all(spark, name, full)
    assert marts == _state(spark, name, full)[1]
    assert erasure.erase_users(spark, name, root, wh, users).count() == 0
    assert _state(spark, name, wh) == (events, marts)


def test_events_are_read_once_to_count_and_once_to_store(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ev = spark.createDataFrame([(u, p, 1512100000, dt) for u, p, dt in ROWS], "user_id long, product_id long, ts long, dt string")
    folder = fresh_folder(spark, "test-kept")
    forget = F.broadcast(spark.createDataFrame([(7,)], "user_id long"))
    assert erasure._store_kept(spark, ev.mapInArrow(counted, ev.schema), folder, forget)
    assert read.value == 2 * len(ROWS)
    assert {tuple(r) for r in spark.read.schema(erasure.REPORT).parquet(f"{folder}/report").collect()} == REPORT
    assert spark.read.parquet(f"{folder}/kept").count() == 4  # not those of 2017-12-03, which lost nothing
