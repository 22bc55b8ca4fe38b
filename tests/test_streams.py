"""Streaming jobs fed in several files, stopped and restarted midway."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from ledgerflow.streaming import reports


def _split(src, parts, order=None):
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    folder = tempfile.mkdtemp(prefix="ledgerflow-feed-")
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, chunk))
    return folder, files


def test_reports_stream_once_per_id_across_restart(spark, data_root):
    src = f"{data_root}/odd/desk_reports.parquet"
    feed, files = _split(src, 4)
    out = tempfile.mkdtemp(prefix="ledgerflow-out-")
    sink, ckpt = os.path.join(out, "sink"), os.path.join(out, "ckpt")
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    reports.ingest_reports(spark, feed, sink, ckpt, files_per_batch=1)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    reports.ingest_reports(spark, feed, sink, ckpt, files_per_batch=1)
    got = spark.read.parquet(sink)
    want = spark.read.parquet(src).distinct()
    assert got.count() == want.count() == want.select("id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


NAMES = ["travel_trips", "travel_requests", "travel_rooms", "travel_account_trips", "travel_accounts", "travel_hotels"]
