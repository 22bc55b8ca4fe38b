"""The request log served continuously, with the outcomes of the batch run.

Requests take effect by their ``seq``, in whatever order they arrive. Each micro-batch serves the log again from its own lowest new ``seq`` on,
starting from the trips as they were before it. Where requests arrive in order that is the micro-batch alone; one that comes late costs
as much as came after it. What a micro-batch writes replaces all earlier outcomes and trip states from that ``seq`` on: nothing is
rewritten, and readers leave out what was replaced. So the outcomes always equal those of the batch run over what has arrived.

A request that is delivered again changes nothing. Everything that a micro-batch writes is published at once, so a restart
neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.jobs import publish, published
from ledgerflow.plans.travel_requests import history, process_log, switch_decisions
from ledgerflow.session import scratch_path, stored
from ledgerflow.sources.tables import TRAVEL, read_tables, table_path
from ledgerflow.streaming.files import stream_path

#: What each micro-batch adds: its new requests, the outcomes and trip states from its lowest one on, and that one's ``seq``.
PARTS = {
    "log": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRAVEL["travel_requests"].schema),
    "outcomes": "seq long, kind string, status string, result string, batch long",
    "states": "trip_id long, seq long, room_id long, cancel_date date, batch long",
    "progress": "batch long, lowest long",
}
TABLES = ["travel_trips", "travel_rooms", "travel_account_trips", "travel_accounts", "travel_hotels"]


def _written(spark: SparkSession, out: str, batches: bool = True) -> dict[str, DataFrame]:
    """All that finished micro-batches wrote, without what later ones replaced."""
    records = spark.read.parquet(table_path(f"{out}/batch-*", "-".join(["commit", *sorted(PARTS)]))).distinct().collect() if batches else []
    paths = {name: [r["path"] for r in records if r["name"] == name] for name in PARTS}
    parts = {name: spark.read.schema(schema).parquet(*paths[name]) if paths[name] else spark.createDataFrame([], schema) for name, schema in PARTS.items()}
    valid, replaced_from = [], 2**63 - 1
    for batch, lowest in sorted(map(tuple, parts["progress"].collect()), reverse=True):
        valid.append((batch, replaced_from))
        replaced_from = min(replaced_from, replaced_from if lowest is None else lowest)
    until = F.broadcast(spark.createDataFrame(valid, "batch long, until long"))
    return parts | {name: parts[name].join(until, "batch").where("seq < until").drop("batch", "until") for name in ("outcomes", "states")}


def _trips(given: DataFrame, states: DataFrame) -> DataFrame:
    """The trips as given, with the last of these states."""
    last = states.groupBy(F.col("trip_id").alias("id")).agg(F.max_by(F.struct("room_id", "cancel_date"), "seq").alias("state"))
    now = {c: F.when(F.col("state").isNotNull(), F.col("state")[c]).otherwise(F.col(c)) for c in ("room_id", "cancel_date")}
    return given.join(last, "id", "left").withColumns(now).select(*given.columns)


def serve_requests(spark: SparkSession, root: str, source: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None, until_caught_up: bool = True):
    """Serve request files from ``source`` against the tables in ``root``; ``outcomes`` and ``current_trips`` read the results under ``out``."""
    trips, rooms, links, accounts, hotels = read_tables(spark, root, TABLES).values()

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        if published(spark, f"{out}/batch-{batch_id}", PARTS) is not None:
            return
        before = _written(spark, out, batch_id > 0)
        arrived = stored(batch.dropDuplicates(["seq"]).join(before["log"].select("seq"), "seq", "left_anti").select(*batch.columns), "arrived")
        lowest = arrived.agg(F.min("seq")).first()[0]
        since = F.col("seq") >= F.lit(lowest)
        start = _trips(trips, before["states"].where(~since))
        served = arrived.unionByName(before["log"].where(since))
        states = history(start, served, switch_decisions(start, served, rooms, links, accounts)).where("from_seq is not null")
        number = F.lit(batch_id).cast("long").alias("batch")
        publish(spark, {
            "log": arrived,
            "outcomes": process_log(start, served, rooms, links, accounts, hotels)["outcomes"].select("*", number),
            "states": states.select("trip_id", F.col("from_seq").alias("seq"), "room_id", "cancel_date", number),
            "progress": spark.createDataFrame([(batch_id, lowest)], PARTS["progress"]),
        }, f"{out}/batch-{batch_id}")

    reader = spark.readStream.schema(TRAVEL["travel_requests"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(stream_path(spark, source)).writeStream.foreachBatch(serve_batch).option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per request that has arrived: seq, kind, status and result."""
    return _written(spark, out)["outcomes"]


def current_trips(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The trips of ``root`` after all requests that have arrived."""
    return _trips(read_tables(spark, root, TABLES)["travel_trips"], _written(spark, out)["states"])


def travel_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Serve ``<root>/travel_requests.parquet`` as a stream into fresh folders and return all outcomes."""
    out = scratch_path(spark, "travel-requests-out")
    serve_requests(spark, root, table_path(root, "travel_requests"), out, scratch_path(spark, "travel-requests-ckpt"))
    return outcomes(spark, out)
