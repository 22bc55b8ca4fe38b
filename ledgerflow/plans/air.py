"""Airline reports: flights, airlines, airports, customers and tickets, plus ticket purchases.

Tables (DataFrames in a dict):
  flights(id, departure_time, arrival_time, status, origin_airport_id, destination_airport_id, airline_id)
  airlines(id, name, nationality, rating)
  airports(id, name, town_id)
  towns(id, name)
  customers(id, first_name, last_name, date_of_birth, home_town_id)
  tickets(id, customer_id, flight_id, price, class, seat)
  bank_accounts(customer_id, balance)

Tickets are the fact table. Distinct-customer results are semi-joins on (customer) keys reduced to distinct
pairs before they meet the customer table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import person_name, year_diff
from ledgerflow.operators.integrity import assign_ids
from ledgerflow.operators.ranking import top_k
from ledgerflow.operators.sequential import fold_balance

Tables = dict[str, DataFrame]


def flights_by_status(t: Tables, status: str = "Delayed") -> DataFrame:
    """Flights in one status with their departure and arrival times."""
    return t["flights"].where(F.col("status") == status).select(
        F.col("id").alias("flight_id"), "departure_time", "arrival_time")


def top_airlines(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` best-rated airlines operating at least one flight (rating desc, then id)."""
    flying = t["airlines"].join(t["flights"].select(F.col("airline_id").alias("id")), "id", "left_semi")
    out = flying.select(F.col("id").alias("airline_id"), F.col("name").alias("airline_name"), "nationality", "rating")
    return top_k(out, n, [F.col("rating").desc_nulls_last(), F.col("airline_id").asc()])


def home_departures(t: Tables) -> DataFrame:
    """Distinct customers holding a ticket on a flight leaving from an airport in their (existing) home town."""
    legs = (t["tickets"].select("customer_id", "flight_id")
            .join(t["flights"].select(F.col("id").alias("flight_id"), "origin_airport_id"), "flight_id")
            .join(t["airports"].select(F.col("id").alias("origin_airport_id"), "town_id"), "origin_airport_id")
            .select("customer_id", "town_id").distinct())
    cust = t["customers"]
    towns = t["towns"].select(F.col("id").alias("town_id"), F.col("name").alias("home_town"))
    hit = cust.join(legs, (cust["id"] == legs["customer_id"]) & (cust["home_town_id"] == legs["town_id"]), "left_semi")
    return hit.join(towns, hit["home_town_id"] == towns["town_id"]).select(
        F.col("id").alias("customer_id"), person_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "home_town")


def _customers_on(t: Tables, status: str) -> DataFrame:
    """Existing customers holding a ticket on an existing flight in ``status`` (one row per customer)."""
    flights = t["flights"].where(F.col("status") == status).select(F.col("id").alias("flight_id"))
    holders = t["tickets"].join(flights, "flight_id", "left_semi").select(F.col("customer_id").alias("id")).distinct()
    return t["customers"].join(holders, "id", "left_semi")


def departing_customers(t: Tables, as_of: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Distinct customers on Departing flights with their calendar-year age at ``as_of``."""
    c = _customers_on(t, "Departing")
    return c.select(F.col("id").alias("customer_id"), person_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    year_diff(F.col("date_of_birth"), F.lit(as_of)).cast("int").alias("age"))


def young_arrivals(t: Tables, under: int = 21, as_of: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Distinct customers younger than ``under`` (calendar years at ``as_of``) holding tickets on Arrived flights."""
    c = _customers_on(t, "Arrived").withColumn("age", year_diff(F.col("date_of_birth"), F.lit(as_of)).cast("int"))
    return c.where(F.col("age") < under).select(
        F.col("id").alias("customer_id"), person_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "age")


def top_delayed_tickets(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` dearest tickets on Delayed flights, with holder and destination airport."""
    flights = t["flights"].where(F.col("status") == "Delayed").select(F.col("id").alias("flight_id"),
                                                                      "destination_airport_id")
    airports = t["airports"].select(F.col("id").alias("destination_airport_id"), F.col("name").alias("destination"))
    cust = t["customers"].select(F.col("id").alias("customer_id"), "first_name", "last_name")
    j = (t["tickets"].select(F.col("id").alias("ticket_id"), "customer_id", "flight_id", F.col("price").alias("ticket_price"))
         .join(flights, "flight_id").join(cust, "customer_id").join(airports, "destination_airport_id"))
    out = j.select("customer_id", person_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                   "ticket_price", "destination", "ticket_id")
    return top_k(out, n, [F.col("ticket_price").desc_nulls_last(), F.col("customer_id").asc(),
                          F.col("ticket_id").asc()]).drop("ticket_id")


def last_departures(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` latest Departing flights whose two airports exist, with airport names."""
    origin = t["airports"].select(F.col("id").alias("origin_airport_id"), F.col("name").alias("origin"))
    dest = t["airports"].select(F.col("id").alias("destination_airport_id"), F.col("name").alias("destination"))
    j = (t["flights"].where(F.col("status") == "Departing")
         .join(origin, "origin_airport_id").join(dest, "destination_airport_id"))
    out = j.select(F.col("id").alias("flight_id"), "departure_time", "arrival_time", "origin", "destination")
    return top_k(out, n, [F.col("departure_time").desc_nulls_last(), F.col("flight_id").desc()])


def departing_passengers(t: Tables) -> DataFrame:
    """Tickets on Departing flights per existing origin airport."""
    flights = t["flights"].where(F.col("status") == "Departing").select(F.col("id").alias("flight_id"),
                                                                        "origin_airport_id")
    per_flight = t["tickets"].groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    airports = t["airports"].select(F.col("id").alias("origin_airport_id"), F.col("name").alias("airport_name"))
    j = per_flight.join(flights, "flight_id").join(airports, "origin_airport_id")
    return j.groupBy("origin_airport_id", "airport_name").agg(F.sum("n").cast("bigint").alias("passengers")).select(
        F.col("origin_airport_id").alias("airport_id"), "airport_name", "passengers")


INSUFFICIENT = "Insufficient bank account balance for ticket purchase."


def purchase_tickets(t: Tables, requests: DataFrame) -> dict[str, DataFrame]:
    """Apply purchases per customer in (event_id, ts) order: buy and debit when the balance covers the price.

    ``requests`` has (event_id, ts, customer_id, flight_id, price, class, seat). A rejected purchase changes
    nothing, so a later cheaper one may still fit. Returns outcomes (event_id, status, reason, balance_after),
    the tickets with accepted purchases appended under fresh ids, and the new bank balances.
    """
    folded = fold_balance(requests, t["bank_accounts"], "customer_id", ["event_id", "ts"], "price")
    reason = (F.when(F.col("_start").isNull(), F.lit(INSUFFICIENT))
              .when(F.col("price").isNull(), F.lit("invalid price"))
              .when(~F.col("_admitted"), F.lit(INSUFFICIENT)))
    outcomes = folded.select(
        "event_id", F.when(F.col("_admitted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"), "balance_after")
    bought = folded.where(F.col("_admitted"))
    fresh = assign_ids(bought, t["tickets"], "id", [F.col("customer_id"), F.col("event_id"), F.col("ts")], "id")
    tickets = t["tickets"].unionByName(fresh.select(*t["tickets"].columns))
    spent = bought.groupBy("customer_id").agg(F.sum("price").alias("_spent"))
    balances = t["bank_accounts"].join(spent, "customer_id", "left").select(
        "customer_id", (F.col("balance") - F.coalesce(F.col("_spent"), F.lit(0))).cast(
            t["bank_accounts"].schema["balance"].dataType).alias("balance"))
    return {"outcomes": outcomes, "tickets": tickets, "bank_accounts": balances}
