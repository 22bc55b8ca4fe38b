"""Bakery: products, their ingredients and distributors, customers and their feedback.

Tables (DataFrames passed in a dict, snake_case columns):
  products(id, name, description)
  feedbacks(product_id, customer_id, rate decimal(4,2), description)
  customers(id, first_name, last_name, age, gender, phone_number, country_id)
  countries(id, name)
  distributors(id, name, country_id)
  ingredients(id, name, distributor_id)
  products_ingredients(product_id, ingredient_id)

Feedback is the fact table. Means over fan-out joins are computed from per-product (sum, count) pairs first,
which gives the same mean as averaging the joined rows while shuffling one row per product instead of one
per (feedback, link) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dec_mean6, fold_key, int_div, person_name
from ledgerflow.operators.joins import not_in
from ledgerflow.operators.ranking import top_k, top_values_per_group
from ledgerflow.operators.sequential import admit_under_quota

Tables = dict[str, DataFrame]

#: Links of products to ingredients go to this many tasks at least.
LINK_TASKS = 200


def _rate_totals(feedbacks: DataFrame) -> DataFrame:
    """Per product: sum and count of the non-NULL rates (partially aggregated before the shuffle)."""
    return feedbacks.groupBy("product_id").agg(F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_n"))


def top_rated(t: Tables, n: int = 10) -> DataFrame:
    """Top ``n`` (name, description) groups by truncated mean rate (NULL last), then number of rates."""
    per_product = _rate_totals(t["feedbacks"])
    prods = t["products"].select(F.col("id").alias("p_id"), "name", "description")
    grouped = (per_product.join(prods, F.col("product_id") == F.col("p_id"))
               .groupBy("name", "description")
               .agg(F.sum("rate_sum").alias("s"), F.sum("rate_n").alias("c")))
    out = grouped.select("name", "description", dec_mean6(F.col("s"), F.col("c")).alias("average_rate"),
                         F.col("c").cast("bigint").alias("feedbacks_amount"))
    return top_k(out, n, [F.col("average_rate").desc_nulls_last(), F.col("feedbacks_amount").desc(),
                          F.col("name").asc_nulls_first(), F.col("description").asc_nulls_first()])


def low_ratings(t: Tables, below: float = 5) -> DataFrame:
    """Feedback rated below ``below`` with its existing author's age and gender."""
    cust = t["customers"].select(F.col("id").alias("customer_id"), "age", "gender")
    low = t["feedbacks"].where(F.col("rate") < F.lit(below))
    return low.join(cust, "customer_id").select("product_id", "rate", "description", "customer_id", "age", "gender")


def silent_customers(t: Tables) -> DataFrame:
    """Customers NOT IN the feedback authors; empty when any feedback has a NULL author (SQL NOT IN)."""
    silent = not_in(t["customers"], "id", t["feedbacks"], "customer_id")
    return silent.select(person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
                         "phone_number", "gender")


def frequent_reviewers(t: Tables, min_count: int = 3) -> DataFrame:
    """Every feedback row of existing customers with at least ``min_count`` feedback rows."""
    fb = t["feedbacks"]
    heavy = fb.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    cust = t["customers"].select(F.col("id").alias("c_id"), "first_name", "last_name")
    return (fb.join(heavy.select("customer_id"), "customer_id", "left_semi")
            .join(cust, F.col("customer_id") == F.col("c_id"))
            .select("product_id", person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
                    "description"))


def customer_search(t: Tables, min_age: int = 21, name_part: str = "an", phone_end: int = 38,
                    not_country: str = "Greece") -> DataFrame:
    """Customers (in an existing country) matching the age-and-name rule or the phone-and-country rule."""
    countries = t["countries"].select(F.col("id").alias("k_id"), F.col("name").alias("country"))
    j = t["customers"].join(countries, F.col("country_id") == F.col("k_id"))
    rule_a = (F.col("age") >= min_age) & F.lower(F.col("first_name")).contains(name_part.lower())
    rule_b = (F.expr("try_cast(right(phone_number, 2) AS INT)") == phone_end) & (
        fold_key(F.col("country")) != fold_key(F.lit(not_country)))
    return j.where(F.coalesce(rule_a, F.lit(False)) | F.coalesce(rule_b, F.lit(False))).select(
        "first_name", "age", "phone_number")


def _supply_chain(t: Tables) -> DataFrame:
    links = t["products_ingredients"]
    ingr = t["ingredients"].select(F.col("id").alias("i_id"), F.col("name").alias("ingredient_name"), "distributor_id")
    dist = t["distributors"].select(F.col("id").alias("d_id"), F.col("name").alias("distributor_name"),
                                    F.col("country_id").alias("d_country"))
    return links, ingr, dist


def _rated_chain(t: Tables) -> DataFrame:
    """Every link of a rated product with the three names and the product's rate totals.

    Nearly every link is a name triple of its own, so a task that sorts and groups links holds all of its share in memory.
    They are dealt out by ingredient to a fixed number of tasks, which Spark doesn't merge into a few large ones.
    """
    links, ingr, dist = _supply_chain(t)
    prods = t["products"].select(F.col("id").alias("p_id"), F.col("name").alias("product_name"))
    tasks = max(LINK_TASKS, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (links.join(_rate_totals(t["feedbacks"]), "product_id")
            .join(prods, F.col("product_id") == F.col("p_id"))
            .repartition(tasks, "ingredient_id")
            .join(ingr, F.col("ingredient_id") == F.col("i_id"))
            .join(dist, F.col("distributor_id") == F.col("d_id")))


def mid_rated_supply(t: Tables, lo: float = 5, hi: float = 8) -> DataFrame:
    """(distributor, ingredient, product) name triples whose truncated mean rate lies in [lo, hi].

    The mean of a name triple is taken over all feedback of the products behind it, as the joined rows
    would give, from per-product (sum, count) pairs.
    """
    grouped = _rated_chain(t).groupBy("distributor_name", "ingredient_name", "product_name").agg(
        F.sum("rate_sum").alias("s"), F.sum("rate_n").alias("c"))
    out = grouped.select("distributor_name", "ingredient_name", "product_name",
                         dec_mean6(F.col("s"), F.col("c")).alias("average_rate"))
    return out.where(F.col("average_rate").between(F.lit(lo), F.lit(hi)))


def best_country(t: Tables) -> DataFrame:
    """Countries whose customers' feedback has the highest truncated mean rate, ties kept."""
    cust = t["customers"].select(F.col("id").alias("customer_id"), "country_id")
    countries = t["countries"].select(F.col("id").alias("country_id"), F.col("name").alias("country_name"))
    per_customer = t["feedbacks"].groupBy("customer_id").agg(F.sum("rate").alias("s"), F.count("rate").alias("c"))
    per_country = (per_customer.join(cust, "customer_id").join(countries, "country_id")
                   .groupBy("country_name").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
                   .select("country_name", dec_mean6(F.col("s"), F.col("c")).alias("feedback_rate")))
    # one row per country: the global maximum is a window over that small aggregate
    top = per_country.withColumn("top", F.max("feedback_rate").over(Window.partitionBy()))
    return top.where(F.col("feedback_rate") == F.col("top")).select("country_name", "feedback_rate")


def top_distributor(t: Tables) -> DataFrame:
    """Per country name, the distributor names supplying most ingredients, ties kept."""
    countries = t["countries"].select(F.col("id").alias("k_id"), F.col("name").alias("country_name"))
    dist = t["distributors"].select(F.col("id").alias("d_id"), F.col("name").alias("distributor_name"), "country_id")
    per_dist = t["ingredients"].groupBy("distributor_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_dist.join(dist, F.col("distributor_id") == F.col("d_id"))
              .join(countries, F.col("country_id") == F.col("k_id"))
              .groupBy("country_name", "distributor_name").agg(F.sum("n").alias("n")))
    return top_values_per_group(counts, ["country_name"], "n", 1).select("country_name", "distributor_name")


def single_source(t: Tables) -> DataFrame:
    """Products whose linked ingredients have exactly one distinct distributor, with mean rate and supplier.

    One row per product and (distributor name, country name) reached through its links; an ingredient with no
    (or an unknown) distributor adds a row with NULL names. The mean rate is the product's, NULL if unrated.
    """
    links, ingr, dist = _supply_chain(t)
    reach = (links.join(ingr, F.col("ingredient_id") == F.col("i_id"), "left")
             .join(dist, F.col("distributor_id") == F.col("d_id"), "left"))
    single = reach.groupBy("product_id").agg(F.countDistinct("d_id").alias("k")).where(F.col("k") == 1)
    countries = t["countries"].select(F.col("id").alias("k_id"), F.col("name").alias("distributor_country"))
    prods = t["products"].select(F.col("id").alias("p_id"), F.col("name").alias("product_name"))
    rows = (reach.join(single.select("product_id"), "product_id", "left_semi")
            .join(countries, F.col("d_country") == F.col("k_id"), "left")
            .select("product_id", "distributor_name", "distributor_country").distinct()
            .join(prods, F.col("product_id") == F.col("p_id"))
            .join(_rate_totals(t["feedbacks"]), "product_id", "left"))
    return rows.select("product_name", dec_mean6(F.col("rate_sum"), F.col("rate_n")).alias("product_average_rate"),
                       "distributor_name", "distributor_country")


def rating_label(t: Tables) -> DataFrame:
    """Bulk form of the per-product rating label: Poor, Average, Good or 'No rating'.

    The mean is rounded half up to cents in integer arithmetic; the higher band wins at 5 and 8.
    """
    totals = _rate_totals(t["feedbacks"])
    prods = t["products"].select(F.col("id").alias("product_id"))
    j = prods.join(totals, "product_id", "left")
    cents = int_div(F.col("rate_sum") * F.lit(200) + F.col("rate_n"), F.col("rate_n") * F.lit(2))
    label = (F.when(cents.isNull(), F.lit("No rating"))
             .when((cents >= 800) & (cents <= 1000), F.lit("Good"))
             .when((cents >= 500) & (cents < 800), F.lit("Average"))
             .when((cents >= 0) & (cents < 500), F.lit("Poor")))
    return j.select("product_id", label.alias("label"))


QUOTA_MESSAGE = "You are limited to only 3 feedbacks per product!"


def submit_feedback(t: Tables, requests: DataFrame, quota: int = 3) -> tuple[DataFrame, DataFrame]:
    """Admit feedback requests in ``seq`` order unless the customer would exceed ``quota`` feedback rows.

    ``requests`` has (seq, ts, customer_id, product_id, rate, description). A request naming an unknown
    customer or product is rejected first and uses no quota. Returns (new feedbacks, outcomes) where outcomes
    are (seq, status, reason), one per request.
    """
    cust = t["customers"].select(F.col("id").alias("_c"))
    prod = t["products"].select(F.col("id").alias("_p"))
    checked = (requests.join(cust, F.col("customer_id") == F.col("_c"), "left")
               .join(prod, F.col("product_id") == F.col("_p"), "left")
               .withColumn("_reason", F.when(F.col("_c").isNull(), F.lit("unknown customer"))
                           .when(F.col("_p").isNull(), F.lit("unknown product")))
               .drop("_c", "_p"))
    used = t["feedbacks"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("used"))
    decided = admit_under_quota(checked, used, ["customer_id"], [F.col("seq"), F.col("ts")], quota,
                                valid=F.col("_reason").isNull())
    outcomes = decided.select(
        "seq",
        F.when(F.col("_admitted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("_admitted"), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("_reason"), F.lit(QUOTA_MESSAGE))).alias("reason"),
    )
    added = decided.where(F.col("_admitted")).select(*t["feedbacks"].columns)
    return t["feedbacks"].unionByName(added), outcomes


def cascade_delete(t: Tables, doomed: DataFrame) -> Tables:
    """Delete the products listed in ``doomed`` (column id) with their feedback and ingredient links."""
    ids = doomed.select(F.col("id").alias("_d")).distinct()
    return {
        "products": t["products"].join(ids, F.col("id") == F.col("_d"), "left_anti"),
        "feedbacks": t["feedbacks"].join(ids, F.col("product_id") == F.col("_d"), "left_anti"),
        "products_ingredients": t["products_ingredients"].join(ids, F.col("product_id") == F.col("_d"), "left_anti"),
    }


