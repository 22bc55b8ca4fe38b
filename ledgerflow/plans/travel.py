"""Travel reports: cities, accounts, rooms, trips and travellers.

Every report reads the travel tables from a root folder (``<root>/<table>.parquet``) and returns a DataFrame.
Joins are inner equi-joins on the declared references unless stated. ``travel_cities`` is a fixed
600-row table and is broadcast; every other join is left to adaptive execution, which broadcasts a side only
after measuring it at run time and otherwise shuffles both sides by the join key.

Each report has a SQL statement of the same result beside it (``*_SQL``), written for DuckDB over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import concat_text, fold_key, full_name, trunc_percent
from ledgerflow.operators.ranking import argmax_per_group, global_dense_rank
from ledgerflow.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def cities_in_country(spark: SparkSession, root: str, code: str = "BG") -> DataFrame:
    """Cities whose country code equals ``code``, ignoring case and trailing spaces."""
    cities = _t(spark, root, "travel_cities")
    return cities.where(fold_key(F.col("country_code")) == fold_key(F.lit(code))).select("id", "name")


CITIES_IN_COUNTRY_SQL = """
SELECT id, name FROM travel_cities WHERE lower(rtrim(country_code)) = lower(rtrim('BG'))
"""


def born_after(spark: SparkSession, root: str, year: int = 1991) -> DataFrame:
    """Accounts born in a later calendar year than ``year``, with full name (cut to 90 characters)."""
    acc = _t(spark, root, "travel_accounts")
    return acc.where(F.col("birth_date") >= F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))).select(
        full_name(F.col("first_name"), F.col("middle_name"), F.col("last_name")).alias("full_name"),
        F.year("birth_date").cast("int").alias("birth_year"),
    )


BORN_AFTER_SQL = """
SELECT substr(concat(first_name, ' ', CASE WHEN middle_name IS NOT NULL THEN middle_name || ' ' ELSE '' END,
                     last_name), 1, 90) AS full_name,
       CAST(year(birth_date) AS INTEGER) AS birth_year
FROM travel_accounts WHERE year(birth_date) > 1991
"""


def email_prefix(spark: SparkSession, root: str, prefix: str = "e") -> DataFrame:
    """Accounts whose email starts with ``prefix`` (ignoring case), with home town and MM-dd-yyyy birth date."""
    acc = _t(spark, root, "travel_accounts")
    cities = _t(spark, root, "travel_cities")
    hit = acc.where(F.lower(F.substring("email", 1, 1)) == F.lower(F.lit(prefix)))
    joined = hit.join(F.broadcast(cities.select(F.col("id").alias("c_id"), F.col("name").alias("hometown"))),
                      F.col("city_id") == F.col("c_id"))
    return joined.select("first_name", "last_name", F.date_format("birth_date", "MM-dd-yyyy").alias("birth_date"),
                         "hometown", "email")


EMAIL_PREFIX_SQL = """
SELECT a.first_name, a.last_name, strftime(a.birth_date, '%m-%d-%Y') AS birth_date, c.name AS hometown, a.email
FROM travel_accounts a JOIN travel_cities c ON c.id = a.city_id
WHERE lower(substr(a.email, 1, 1)) = 'e'
"""


def rooms_of_type(spark: SparkSession, root: str, type: str = "First Class") -> DataFrame:
    """Rooms of one type (ignoring case and trailing spaces) with their hotel and city names."""
    rooms = _t(spark, root, "travel_rooms")
    hotels = _t(spark, root, "travel_hotels").select(F.col("id").alias("h_id"), F.col("name").alias("hotel"),
                                                      F.col("city_id"))
    cities = _t(spark, root, "travel_cities").select(F.col("id").alias("c_id"), F.col("name").alias("city"))
    hit = rooms.where(fold_key(F.col("type")) == fold_key(F.lit(type)))
    return (hit.join(hotels, F.col("hotel_id") == F.col("h_id"))
            .join(F.broadcast(cities), F.col("city_id") == F.col("c_id"))
            .select("id", "price", "hotel", "city"))


ROOMS_OF_TYPE_SQL = """
SELECT r.id, r.price, h.name AS hotel, c.name AS city
FROM travel_rooms r JOIN travel_hotels h ON h.id = r.hotel_id JOIN travel_cities c ON c.id = h.city_id
WHERE lower(rtrim(r.type)) = lower('First Class')
"""


def trip_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per trip in an existing room of an existing hotel: 0 if cancelled, else base rate (NULL as 0) + price."""
    trips = _t(spark, root, "travel_trips")
    rooms = _t(spark, root, "travel_rooms").select(F.col("id").alias("r_id"), "price", F.col("type").alias("room_type"),
                                                    "hotel_id")
    hotels = _t(spark, root, "travel_hotels").select(F.col("id").alias("h_id"), F.col("name").alias("hotel_name"),
                                                      "base_rate")
    j = trips.join(rooms, F.col("room_id") == F.col("r_id")).join(hotels, F.col("hotel_id") == F.col("h_id"))
    revenue = F.when(F.col("cancel_date").isNotNull(), F.lit(0).cast("decimal(15,2)")).otherwise(
        F.coalesce(F.col("base_rate"), F.lit(0).cast("decimal(15,2)")) + F.col("price"))
    return j.select("id", "hotel_name", "room_type", revenue.cast("decimal(15,2)").alias("revenue"))


TRIP_REVENUE_SQL = """
SELECT t.id, h.name AS hotel_name, r.type AS room_type,
       CAST(CASE WHEN t.cancel_date IS NOT NULL THEN 0 ELSE coalesce(h.base_rate, 0) + r.price END AS DECIMAL(15,2)) AS revenue
FROM travel_trips t JOIN travel_rooms r ON r.id = t.room_id JOIN travel_hotels h ON h.id = r.hotel_id
"""


def _traveller_trips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (account, trip) pairs whose account and trip exist, with name and trip length."""
    links = _t(spark, root, "travel_account_trips").select("account_id", "trip_id").distinct()
    acc = _t(spark, root, "travel_accounts").select(F.col("id").alias("a_id"), "first_name", "last_name")
    trips = _t(spark, root, "travel_trips").select(F.col("id").alias("t_id"), "arrival_date", "return_date")
    j = links.join(acc, F.col("account_id") == F.col("a_id")).join(trips, F.col("trip_id") == F.col("t_id"))
    return j.select(
        "account_id",
        concat_text(F.col("first_name"), " ", F.col("last_name")).alias("full_name"),
        F.datediff("return_date", "arrival_date").cast("int").alias("longest_trip"),
    )


def longest_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every traveller's trips with their length in days and its global dense rank, longest first."""
    ranked = global_dense_rank(_traveller_trips(spark, root), "longest_trip", "rank", descending=True)
    return ranked.select("account_id", "full_name", "longest_trip", F.col("rank").cast("int"))


def shortest_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every traveller's trips with their length in days and its global dense rank, shortest first."""
    ranked = global_dense_rank(_traveller_trips(spark, root), "longest_trip", "rank", descending=False)
    return ranked.select("account_id", "full_name", "longest_trip", F.col("rank").cast("int"))


_TRAVELLER_TRIPS_SQL = """
WITH p AS (SELECT DISTINCT account_id, trip_id FROM travel_account_trips),
d AS (SELECT p.account_id, a.first_name || ' ' || a.last_name AS full_name,
             CAST(t.return_date - t.arrival_date AS INTEGER) AS longest_trip
      FROM p JOIN travel_accounts a ON a.id = p.account_id JOIN travel_trips t ON t.id = p.trip_id)
"""
LONGEST_RANK_SQL = _TRAVELLER_TRIPS_SQL + """
SELECT account_id, full_name, longest_trip, CAST(dense_rank() OVER (ORDER BY longest_trip DESC) AS INTEGER) AS rank FROM d
"""
SHORTEST_RANK_SQL = _TRAVELLER_TRIPS_SQL + """
SELECT account_id, full_name, longest_trip, CAST(dense_rank() OVER (ORDER BY longest_trip ASC) AS INTEGER) AS rank FROM d
"""


def _trip_place(spark: SparkSession, root: str) -> DataFrame:
    """Trip id with the hotel city of its room, for trips whose room and hotel exist."""
    trips = _t(spark, root, "travel_trips").select(F.col("id").alias("trip"), "room_id")
    rooms = _t(spark, root, "travel_rooms").select(F.col("id").alias("r_id"), "hotel_id")
    hotels = _t(spark, root, "travel_hotels").select(F.col("id").alias("h_id"), F.col("city_id").alias("hotel_city"))
    return (trips.join(rooms, F.col("room_id") == F.col("r_id")).join(hotels, F.col("hotel_id") == F.col("h_id"))
            .select("trip", "hotel_city"))


def hometown_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the distinct trips it takes to a hotel in its own (existing) home city."""
    links = _t(spark, root, "travel_account_trips").select("account_id", "trip_id").distinct()
    acc = _t(spark, root, "travel_accounts").select(F.col("id"), "email", "city_id")
    cities = _t(spark, root, "travel_cities").select(F.col("id").alias("c_id"), F.col("name"))
    j = (links.join(acc, F.col("account_id") == F.col("id"))
         .join(_trip_place(spark, root), (F.col("trip_id") == F.col("trip")) & (F.col("hotel_city") == F.col("city_id")))
         .join(F.broadcast(cities), F.col("city_id") == F.col("c_id")))
    return j.groupBy("id", "email", "name").agg(F.count(F.lit(1)).alias("trips"))


HOMETOWN_TRIPS_SQL = """
SELECT a.id, a.email, c.name, count(DISTINCT p.trip_id) AS trips
FROM (SELECT DISTINCT account_id, trip_id FROM travel_account_trips) p
JOIN travel_accounts a ON a.id = p.account_id
JOIN travel_cities c ON c.id = a.city_id
JOIN travel_trips t ON t.id = p.trip_id
JOIN travel_rooms r ON r.id = t.room_id
JOIN travel_hotels h ON h.id = r.hotel_id AND h.city_id = a.city_id
GROUP BY a.id, a.email, c.name
"""


def top_traveller(spark: SparkSession, root: str) -> DataFrame:
    """Per country code (as stored), the existing account with most distinct trips to hotels there.

    Ties go to the lowest account id; a country without trips gives a NULL account and 0. The pick is an
    ``argmax`` aggregate, so a country holding most trips is reduced map-side before the shuffle.
    """
    links = _t(spark, root, "travel_account_trips").select("account_id", "trip_id").distinct()
    acc = _t(spark, root, "travel_accounts").select(F.col("id").alias("a_id"), "email")
    cities = _t(spark, root, "travel_cities")
    city_country = cities.select(F.col("id").alias("c_id"), "country_code")
    per_account = (links.join(acc.select("a_id"), F.col("account_id") == F.col("a_id"), "left_semi")
                   .join(_trip_place(spark, root), F.col("trip_id") == F.col("trip"))
                   .join(F.broadcast(city_country), F.col("hotel_city") == F.col("c_id"))
                   .groupBy("country_code", "account_id").agg(F.count(F.lit(1)).alias("trips")))
    best = argmax_per_group(per_account, ["country_code"], [F.col("trips"), -F.col("account_id")],
                            ["account_id", "trips"])
    countries = cities.select("country_code").distinct()
    out = countries.join(best, "country_code", "left").join(acc, F.col("account_id") == F.col("a_id"), "left")
    return out.select("account_id", "email", "country_code", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


TOP_TRAVELLER_SQL = """
WITH p AS (SELECT DISTINCT account_id, trip_id FROM travel_account_trips),
c AS (SELECT h.city_id, ci.country_code, p.account_id, p.trip_id
      FROM p JOIN travel_accounts a ON a.id = p.account_id
      JOIN travel_trips t ON t.id = p.trip_id JOIN travel_rooms r ON r.id = t.room_id
      JOIN travel_hotels h ON h.id = r.hotel_id JOIN travel_cities ci ON ci.id = h.city_id),
n AS (SELECT country_code, account_id, count(DISTINCT trip_id) AS trips FROM c GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY trips DESC, account_id) AS rn FROM n)
SELECT b.account_id, a.email, k.country_code, CAST(coalesce(b.trips, 0) AS BIGINT) AS trips
FROM (SELECT DISTINCT country_code FROM travel_cities) k
LEFT JOIN b ON b.country_code = k.country_code AND b.rn = 1
LEFT JOIN travel_accounts a ON a.id = b.account_id
"""


def luggage_fee(spark: SparkSession, root: str, free: int = 5, rate: int = 5) -> DataFrame:
    """Per trip with luggage: total pieces over distinct positive rows and the fee above ``free`` pieces."""
    links = _t(spark, root, "travel_account_trips").distinct().where(F.col("luggage") > 0)
    per_trip = links.groupBy("trip_id").agg(F.sum("luggage").cast("bigint").alias("luggage"))
    fee = F.when(F.col("luggage") <= free, F.lit("$0")).otherwise(
        F.concat(F.lit("$"), (F.col("luggage") * F.lit(rate)).cast("string")))
    return per_trip.select("trip_id", "luggage", fee.alias("fee"))


LUGGAGE_FEE_SQL = """
SELECT trip_id, CAST(sum(luggage) AS BIGINT) AS luggage,
       CASE WHEN sum(luggage) <= 5 THEN '$0' ELSE '$' || CAST(5 * sum(luggage) AS VARCHAR) END AS fee
FROM (SELECT DISTINCT * FROM travel_account_trips) WHERE luggage > 0 GROUP BY trip_id
"""


def itinerary(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct traveller and trip: name, home city, destination city and 'N days' or 'Canceled'."""
    links = _t(spark, root, "travel_account_trips").select("account_id", "trip_id").distinct()
    acc = _t(spark, root, "travel_accounts").select(F.col("id").alias("a_id"), "first_name", "middle_name",
                                                     "last_name", F.col("city_id").alias("home_city"))
    trips = _t(spark, root, "travel_trips").select(F.col("id"), "room_id", "arrival_date", "return_date",
                                                    "cancel_date")
    rooms = _t(spark, root, "travel_rooms").select(F.col("id").alias("r_id"), "hotel_id")
    hotels = _t(spark, root, "travel_hotels").select(F.col("id").alias("h_id"), F.col("city_id").alias("hotel_city"))
    cities = _t(spark, root, "travel_cities")
    home = cities.select(F.col("id").alias("hc_id"), F.col("name").alias("from_city"))
    dest = cities.select(F.col("id").alias("dc_id"), F.col("name").alias("to_city"))
    j = (links.join(acc, F.col("account_id") == F.col("a_id")).join(trips, F.col("trip_id") == F.col("id"))
         .join(rooms, F.col("room_id") == F.col("r_id"), "left")
         .join(hotels, F.col("hotel_id") == F.col("h_id"), "left")
         .join(F.broadcast(home), F.col("home_city") == F.col("hc_id"), "left")
         .join(F.broadcast(dest), F.col("hotel_city") == F.col("dc_id"), "left"))
    duration = F.when(F.col("cancel_date").isNotNull(), F.lit("Canceled")).otherwise(
        F.concat(F.datediff("return_date", "arrival_date").cast("string"), F.lit(" days")))
    return j.select("id", full_name(F.col("first_name"), F.col("middle_name"), F.col("last_name")).alias("full_name"),
                    "from_city", "to_city", duration.alias("duration"))


ITINERARY_SQL = """
SELECT t.id,
       substr(concat(a.first_name, ' ', CASE WHEN a.middle_name IS NOT NULL THEN a.middle_name || ' ' ELSE '' END,
                     a.last_name), 1, 90) AS full_name,
       hc.name AS from_city, dc.name AS to_city,
       CASE WHEN t.cancel_date IS NOT NULL THEN 'Canceled'
            ELSE CAST(t.return_date - t.arrival_date AS VARCHAR) || ' days' END AS duration
FROM (SELECT DISTINCT account_id, trip_id FROM travel_account_trips) p
JOIN travel_accounts a ON a.id = p.account_id JOIN travel_trips t ON t.id = p.trip_id
LEFT JOIN travel_rooms r ON r.id = t.room_id LEFT JOIN travel_hotels h ON h.id = r.hotel_id
LEFT JOIN travel_cities hc ON hc.id = a.city_id LEFT JOIN travel_cities dc ON dc.id = h.city_id
"""


def hotel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per existing hotel and calendar month: occupied room-nights and the truncated occupancy percent.

    A night is occupied when an uncancelled trip in one of the hotel's rooms covers it (arrival night up to
    the night before return); overlapping trips in one room count the night once. The percent divides by the
    hotel's room count times the days of the month. Each trip expands to its own nights only.
    """
    trips = _t(spark, root, "travel_trips").where(
        F.col("cancel_date").isNull() & (F.col("arrival_date") < F.col("return_date")) & F.col("room_id").isNotNull())
    nights = trips.select("room_id", F.explode(F.sequence(F.col("arrival_date"), F.date_sub(F.col("return_date"), 1)))
                          .alias("night")).distinct()
    rooms = _t(spark, root, "travel_rooms").select(F.col("id").alias("room_id"), "hotel_id")
    hotels = _t(spark, root, "travel_hotels").select(F.col("id").alias("hotel_id"), F.col("name").alias("hotel"))
    per_hotel_rooms = rooms.join(hotels, "hotel_id", "left_semi").groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("rooms"))
    used = (nights.join(rooms, "room_id").groupBy("hotel_id", F.trunc("night", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("room_nights")))
    j = used.join(per_hotel_rooms, "hotel_id").join(hotels, "hotel_id")
    capacity = F.col("rooms") * F.dayofmonth(F.last_day(F.col("month")))
    return j.select("hotel_id", "hotel", F.date_format("month", "yyyy-MM").alias("month"),
                    F.col("room_nights").cast("bigint"),
                    trunc_percent(F.col("room_nights"), capacity).cast("int").alias("occupancy_percent"))


HOTEL_OCCUPANCY_SQL = """
WITH t AS (SELECT room_id, arrival_date, return_date FROM travel_trips
           WHERE cancel_date IS NULL AND arrival_date < return_date AND room_id IS NOT NULL),
n AS (SELECT DISTINCT room_id, CAST(unnest(generate_series(arrival_date, return_date - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM t),
k AS (SELECT r.hotel_id, count(*) AS rooms FROM travel_rooms r WHERE r.hotel_id IN (SELECT id FROM travel_hotels) GROUP BY 1),
u AS (SELECT r.hotel_id, date_trunc('month', n.night) AS month, count(*) AS room_nights
      FROM n JOIN travel_rooms r ON r.id = n.room_id GROUP BY 1, 2)
SELECT u.hotel_id, h.name AS hotel, strftime(u.month, '%Y-%m') AS month, u.room_nights,
       CAST(100 * u.room_nights // (k.rooms * day(last_day(u.month))) AS INTEGER) AS occupancy_percent
FROM u JOIN k USING (hotel_id) JOIN travel_hotels h ON h.id = u.hotel_id
"""
