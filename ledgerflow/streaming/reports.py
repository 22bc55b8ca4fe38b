"""Continuous ingestion of the report feed: each report id written once, whatever its lateness.

Resent copies can arrive any time after the first, so de-duplication keeps every id seen in the streaming
state (RocksDB-backed, spilling to the checkpoint folder) instead of expiring ids behind a watermark: a
watermark would drop late copies' *originals* from state and could let a resend through, and no row may be
dropped for its age. The file sink and the checkpoint together make the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import scratch_path
from ledgerflow.streaming.files import stream_path
from ledgerflow.sources.tables import DESK, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ingest_reports(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                   until_caught_up: bool = True):
    """Stream report files from ``source`` into the Parquet table at ``sink``, one row per report id.

    With ``until_caught_up`` the query processes what is there now and stops (a restart resumes from the
    checkpoint); otherwise it keeps running and the caller owns the returned query handle.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(DESK["desk_reports"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reports = reader.parquet(stream_path(spark, source)).dropDuplicates(["id"])
    writer = (reports.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def desk_reports_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion over ``<root>/desk_reports.parquet`` into fresh folders and return the clean table."""
    sink = scratch_path(spark, "desk-reports-sink")
    ingest_reports(spark, table_path(root, "desk_reports"), sink, scratch_path(spark, "desk-reports-ckpt"))
    return spark.read.schema(DESK["desk_reports"].schema).parquet(sink)
