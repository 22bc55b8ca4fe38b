"""Text quality rules judged for documents and for the hosts that they come from.

A host whose documents fail too often loses the others too. Small hosts tell little by themselves, so their failure rates are shrunk
towards the rate of all hosts, by a beta prior that is fitted to how much hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

#: Runs of anything but space and U+0009 to U+000D, and what lies between them.
WORDS, GAPS = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
WINDOW, LEAST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
#: Symbols for every hundred words, mean word length in characters, and repeated lines for every hundred lines with a word.
MOST_SYMBOLS_PERCENT, SHORTEST_MEAN, LONGEST_MEAN, MOST_DUP_LINES_PERCENT = 10, 2, 10, 30
#: Anything but the letters of scripts that put no space between words. Those letters don't make a word too long.
SPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
#: Hosts with a higher expected failure rate are dropped.
HOST_LIMIT = 0.6


def _repeated(hashes: str) -> Column:
    """Start positions, in order, of the windows that stand in the array more than once."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def twice(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
        marked = F.transform(windows, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.transform(F.array(ordered), twice)[0]).otherwise(F.array().cast("array<int>"))


def measures(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Columns ``key`` and ``host``, five counts over each whole text, ``base_failed`` and ``failed``. A null text has no words.

    ``n_repeat_words`` counts the words in eight-word windows found twice or more in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line. ``base_failed`` tells of too few words or too many repeated ones; ``failed`` also of too many symbols or repeated
    lines, and of words that are too short or too long on average.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    with_word = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORDS))
    rows = documents.select(
        F.col(key).alias("key"), F.col(host).alias("host"), F.regexp_extract_all(body, F.lit(WORDS), F.lit(0)).alias("words"), with_word.alias("lines"),
        F.length(F.regexp_replace(body, GAPS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, SPACED, "")).alias("unspaced"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, WINDOW)))
    counts = [F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    spaced_chars = F.col("word_chars") - F.col("unspaced")
    odd_words = (F.col("word_chars") < SHORTEST_MEAN * F.size("words")) | (spaced_chars > LONGEST_MEAN * F.size("words"))
    odd = odd_words | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.size("words")) | (100 * counts[-1] > MOST_DUP_LINES_PERCENT * F.size("lines"))
    rows = rows.select("key", "host", *counts, odd.alias("odd"), windows.alias("windows"))
    rows = rows.select("*", _repeated("windows").alias("repeated")).drop("windows")
    covered = F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW))))
    rows = rows.select("*", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words")).drop("repeated")
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return rows.withColumn("failed", F.col("base_failed") | F.col("odd")).drop("odd")


def prior(hosts: DataFrame) -> tuple[float, float]:
    """Failures and passes that every host is credited with: a beta distribution fitted to ``hosts(n, failures)`` by its moments.

    The variance between hosts is what their rates vary by beyond chance. Hosts that don't differ give a strong prior, up to 1,000 documents.
    """
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.sum("failures").alias("failures"), F.sum("n").alias("n"), F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("chance")).first()
    if not total.n:
        return 1.0, 1.0
    mean = min(max(total.mean, 0.001), 0.999)
    between = (total.spread - mean * (1 - mean) * total.chance) / max(1 - total.chance, 1e-9)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return mean * strength, (1 - mean) * strength


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``measures`` with ``host_rate`` (expected failure rate of the host) and ``kept``.

    A document is kept if it passes all rules itself and its host's rate is within HOST_LIMIT. Documents without a host count as one host
    each and are judged by themselves.
    """
    rows = stored(measures(documents, key, text, host), "measures")
    hosts = stored(rows.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures")), "hosts")
    failures, passes = prior(hosts)
    rates = hosts.select("host", ((F.col("failures") + failures) / (F.col("n") + failures + passes)).alias("host_rate"))
    judged = rows.join(rates, "host", "left").withColumn("kept", ~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) <= HOST_LIMIT)).drop("failed")
    return judged.withColumnsRenamed({"key": key, "host": host})
