"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before kept, and the folder of tables, and returns documents with the same
columns; the last one returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, language, line_dedup, mixing, near_dedup
from ledgerflow.session import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Documents sent to a Python worker at once. Texts are long, and executors keep buffers as large as the largest batch.
BATCH_ROWS = 1000


def in_small_batches(stage: Stage) -> Stage:
    """A stage that sends ``BATCH_ROWS`` documents at once to Python workers. The session keeps this setting, as the result is computed later."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no clear margin between two languages."""
    identify = language.identifier(docs, language.learn(docs))
    return docs.select(F.struct("*").alias("row"), identify("text").alias("found")).where("found.accepted").select("row.*")


@in_small_batches
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    rows = line_dedup.drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"), into="lines")
    text = F.when(F.col("row.text").isNotNull(), F.col("lines.kept"))
    replaced = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(replaced.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh the sources; a document that the mix takes twice has two rows."""
    copies = mixing.mix(docs, [3, 1, 2]).where("copies > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    tokens = docs.select("doc_id", "lang", "source", bpe.codec(spark).checked(F.coalesce("text", F.lit(""))).alias("t"))
    return tokens.select("doc_id", "lang", "source", F.size("t.ids").cast("long").alias("n_tokens"), "t.exact", "t.ids")


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
