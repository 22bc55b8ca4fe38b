"""URL rules that also reach the other addresses of a page.

Addresses that redirect to each other, or name the same canonical address, are aliases. Aliases form connected components, and a block
rule that fits one of them blocks all that no rule names, unless an allow rule fits one of them too.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.session import stored


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``. Rules are a short list written by people."""

    verdict: str
    host: str
    path: str = "/"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found)


def address(url: Column) -> Column:
    """One form for addresses that always lead to the same page: no scheme, fragment, final slash or empty query. Null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), query))


def _resolved(to: Column, url: Column) -> Column:
    """The full address of one without scheme and host, as seen from the page ``url``."""
    path, rest = F.regexp_extract(to, r"(?s)^[^?#]*", 0), F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    whole = F.when(path.startswith("/"), path).when(path == "", path_of(url)).otherwise(F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), path))
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    parts = F.aggregate(F.split(F.regexp_replace(whole, "^/", ""), "/"), F.array().cast("array<string>"), step)
    return F.concat(F.lit("http://"), host_of(url), F.lit("/"), F.array_join(parts, "/"), rest)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links ``a`` to ``b`` from each page's address to its canonical address and to where it redirects.

    Reads link elements with ``rel=canonical`` and meta elements with ``http-equiv=refresh``. A relative address is taken from the page's own.
    """
    tags = F.regexp_extract_all(html, F.lit(r"(?is)<(?:link|meta)\b[^>]*(?:canonical|refresh)[^>]*>"), F.lit(0))
    tag = pages.select(F.col(url).alias("url"), F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    found = tag.select("url", F.coalesce(canonical, refresh).alias("to")).where("to != ''")
    within = F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to"))
    to = within.when(~F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*:") & (host_of(F.col("url")) != ""), _resolved(F.col("to"), F.col("url")))
    return found.select(address(F.col("url")).alias("a"), address(to).alias("b"))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Columns ``key``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block) and ``aliased``.

    A rule that fits an address decides it. Others follow their aliases: block if a block rule fits one of them and no allow rule does, else
    allow. ``aliased`` tells whether an alias decided. ``redirects(from_url, to_url)`` adds links seen by a crawler.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")))
    links = stored(links.where("a != b"), "aliases")
    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), address(F.col(url)).alias("address"))
    rows = rows.withColumn("own", fitting_rule(rules, F.col("host"), F.col("path")))

    groups = components(links)
    # Rules see an address that no page has, such as a blocked redirect target, in the form that address() gives it.
    as_url = F.concat(F.lit("http://"), "node", F.when(F.instr("node", "/") == 0, F.lit("/")).otherwise(F.lit("")))
    by_link = groups.select("component", fitting_rule(rules, host_of(as_url), path_of(as_url))["verdict"].alias("verdict"))
    by_page = rows.join(groups, rows["address"] == groups["node"]).select("component", F.col("own.verdict").alias("verdict"))
    said = reduce(DataFrame.unionByName, [by_link, by_page]).groupBy("component").agg(F.min("verdict").alias("said"))  # allow comes before block
    aliases = groups.join(said.where("said = 'block'"), "component").select("node", "said")
    judged = rows.join(aliases, rows["address"] == aliases["node"], "left")
    verdict = F.coalesce("own.verdict", "said", F.lit("allow"))
    return judged.select(F.col("key").alias(key), "host", "path", "own.rule", verdict.alias("verdict"), (F.col("own").isNull() & F.col("said").isNotNull()).alias("aliased"))
