import os

from pyspark.sql import functions as F

from ledgerflow.operators.changes import upsert_add
from ledgerflow.plans import jobs


def test_snapshot_jobs_keep_every_row(spark, sf_dir, out_dir):
    trips = spark.read.parquet(f"{sf_dir}/travel_trips.parquet").count()
    for job in (jobs.switch_rooms_job, jobs.cancel_trips_job):
        target = os.path.join(out_dir, job.__name__)
        paths = job(spark, sf_dir, target)
        assert spark.read.parquet(paths["travel_trips"]).count() == trips
    rooms = jobs.raise_room_prices_job(spark, sf_dir, os.path.join(out_dir, "rooms"))["travel_rooms"]
    assert spark.read.parquet(rooms).count() == spark.read.parquet(f"{sf_dir}/travel_rooms.parquet").count()
    links = jobs.drop_account_links_job(spark, sf_dir, os.path.join(out_dir, "links"))["travel_account_trips"]
    assert spark.read.parquet(links).where(F.col("account_id") == 47).count() == 0


def test_complete_on_close_job(spark, sf_dir, out_dir):
    reports = spark.read.parquet(f"{sf_dir}/desk_reports.parquet").dropDuplicates(["id"])
    before = reports.select("id", F.lit(None).cast("timestamp_ntz").alias("close_date"))
    paths = jobs.complete_on_close_job(spark, sf_dir, before, out_dir)
    out = spark.read.parquet(paths["desk_reports"])
    done = spark.read.parquet(f"{sf_dir}/desk_status.parquet").where("label = 'completed'").first().id
    assert out.count() == reports.count()
    assert out.where(F.col("close_date").isNotNull() & (F.col("status_id") != done)).count() == 0
    open_before = reports.where(F.col("close_date").isNull()).select("id", "status_id")
    assert out.join(open_before, ["id", "status_id"], "left_semi").count() == open_before.count()


def test_publish_after_a_stopped_write(spark, out_dir):
    """Files without a commit marker are neither repeated nor read."""
    rows = spark.range(10)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out_dir}/t.parquet")
    first = jobs.publish(spark, {"t": rows}, out_dir)
    assert spark.read.parquet(first["t"]).count() == 10
    assert jobs.publish(spark, {"t": rows}, out_dir) == first


def test_upsert_add_keeps_nulls(spark):
    table = spark.createDataFrame([(1, None), (None, 2), (3, 4)], "k int, n int")
    deltas = spark.createDataFrame([(None, 5), (3, 1), (9, 7)], "k int, n int")
    assert {tuple(r) for r in upsert_add(table, deltas, ["k"], "n").collect()} == {(1, None), (None, 7), (3, 5), (9, 7)}
