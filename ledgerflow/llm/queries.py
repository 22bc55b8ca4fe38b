"""The corpus jobs over a folder of tables: each reads its whole table and returns one row for each of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, fingerprints, host_quality, language, licenses, line_dedup, mixing, near_dedup, phrases, sharding, url_filter


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text; digests stand for the ids and the decoded text."""
    tokens = _table(spark, folder, "documents").select("doc_id", bpe.codec(spark).both(F.coalesce("text", F.lit(""))).alias("t")).select("doc_id", "t.*")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that each keeps."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def compare_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare it with that form and with the next document."""
    rows = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", fingerprints.fingerprints(F.col("text").cast("binary")))
    rows = fingerprints.with_next(rows, "doc_id", ["text", "fingerprint"])
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprints.edited(F.col("text"), F.col("next_text")).alias("edited"), "fingerprint", "next_fingerprint")
    rows = rows.select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.fingerprints(F.col("edited").cast("binary")).alias("edited_fingerprint"))
    near = {f"near_{other}": fingerprints.likenesses("fingerprint", column) for other, column in (("edited", "edited_fingerprint"), ("next", "next_fingerprint"))}
    return rows.withColumns(near).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *near)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh the sources 3, 1 and 2 in turn and share out one and a half times all words."""
    mixed = mixing.mix(_table(spark, folder, "documents"), [3, 1, 2], 1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with what two thirds of the labelled documents teach."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    identify = language.identifier(documents, language.learn(documents.where("not held_out")))
    return documents.select("doc_id", "held_out", identify("text").alias("p")).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that three documents or more have in common from all but the last of them."""
    rows = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes."""
    rows = sharding.shard(_table(spark, folder, "documents"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's address by the list of URL rules and by what holds for its aliases."""
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"), url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]
    return url_filter.judge(_table(spark, folder, "pages"), rules)


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules and by how its source does."""
    return host_quality.judge(_table(spark, folder, "documents")).drop("source")


def find_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its family."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.mine(_table(spark, folder, "documents"))
