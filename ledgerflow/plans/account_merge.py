"""Merging accounts that one traveller registered twice under the same email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import fold_key
from ledgerflow.sources.tables import read_table


def merge(accounts: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """Accounts whose emails differ only in case and trailing spaces become the one with the lowest id.

    Returns the ``accounts`` that stay, the ``links`` with one row per account and trip, and the ``removed`` accounts (account_id, merged_into).
    Links of unknown accounts keep their id. Of links that become one, the least luggage counts. Accounts without an email stay.
    """
    email = fold_key(F.col("email"))
    stays = accounts.groupBy(email.alias("same")).agg(F.min("id").alias("merged_into"))
    removed = (accounts.select(F.col("id").alias("account_id"), email.alias("same")).join(stays, "same")
               .where(F.col("account_id") != F.col("merged_into")).select("account_id", "merged_into"))
    moved = links.join(removed, "account_id", "left").withColumn("account_id", F.coalesce("merged_into", "account_id"))
    return {
        "accounts": accounts.join(removed, accounts["id"] == removed["account_id"], "left_anti"),
        "links": moved.groupBy("account_id", "trip_id").agg(F.min("luggage").alias("luggage")),
        "removed": removed,
    }


def merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The links of the travel tables after the merge."""
    return merge(read_table(spark, root, "travel_accounts"), read_table(spark, root, "travel_account_trips"))["links"]
