"""Files read in ranges of bytes: no line is lost, repeated or changed, wherever the ranges meet."""

import io
import os

import pytest

from shoptrail.sources import files

# Lines that need care, made up for this test: a byte-order mark, carriage returns, blank lines, bytes that are no UTF-8.
TEXT = b"\xef\xbb\xbf1,2,3,pv,4\r\n\n\n a \n\xe6\x94\xb6\xe8\x97\x8f\n" + b"x" * 50 + b"\n\xff\xfe\n"


@pytest.mark.parametrize("text", [TEXT, TEXT + b"no end", b"\n", b"one"])
@pytest.mark.parametrize("size", [1, 2, 3, 7, 40, 1000])
@pytest.mark.parametrize("read", [1, 5, 1000])
def test_ranges_give_every_line_once(text, size, read):
    found = [line for start in range(0, len(text), size)
             for lines in files.lines_between(io.BytesIO(text), start, min(start + size, len(text)), read) for line in lines]
    assert found == (text[:-1] if text.endswith(b"\n") else text).split(b"\n")


def test_one_file_is_read_by_several_tasks(spark, scratch):
    lines = ["﻿0"] + [str(i) for i in range(1, 5000)]
    with open(f"{scratch}/big 100%.csv", "w", newline="") as out:
        out.write("\n".join(lines))
    open(f"{scratch}/empty.csv", "w").close()
    read = files.file_lines(spark, scratch, streaming=False, range_bytes=1000)
    assert sorted(r.line for r in read.collect()) == sorted(lines)
    assert {r.file_name for r in read.select("file_name").distinct().collect()} == {"big 100%.csv"}
    assert sum(n > 0 for n in read.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) > 1


def test_stream_reads_new_files_only_after_a_restart(spark, scratch):
    from shoptrail.streaming import ingest

    os.mkdir(f"{scratch}/drop")
    for name in ("a.csv", "b.csv"):
        with open(f"{scratch}/drop/{name}", "w") as out:
            out.write(f"﻿{name}\n\n" + "x\n" * 100)
        ingest.stream_to_files(files.spool_lines(spark, f"{scratch}/drop", range_bytes=16), f"{scratch}/rows", f"{scratch}/checkpoint")
    rows = spark.read.parquet(f"{scratch}/rows").collect()
    assert sorted((r.filename, r.value) for r in rows) == sorted(
        (name, line) for name in ("a.csv", "b.csv") for line in [f"﻿{name}", ""] + ["x"] * 100)


@pytest.mark.parametrize("merged", [True, False])
def test_waiting_log_segments_share_a_micro_batch(spark, scratch, merged):
    from shoptrail.streaming import ingest

    drop = f"{scratch}/drop"
    os.mkdir(drop)
    for start in (0, 6):
        for i in range(start, start + 6):
            with open(f"{drop}/user_behavior.log.{i}", "w") as out:
                out.write(f"{i}\n\n")
        lines = files.live_log_lines(spark, drop)
        if merged:
            lines = files.union_history_and_live(files.spool_lines(spark, drop), lines)
        ingest.stream_to_files(lines, f"{scratch}/rows", f"{scratch}/checkpoint")
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/rows").collect()) == sorted([str(i) for i in range(12)] + [""] * 12)
    assert sorted(name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()) == ["0", "1"]
