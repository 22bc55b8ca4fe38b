import pytest

from ledgerflow.plans import travel
from tests.oracle import assert_same, duck

CASES = [
    (travel.cities_in_country, travel.CITIES_IN_COUNTRY_SQL),
    (travel.born_after, travel.BORN_AFTER_SQL),
    (travel.email_prefix, travel.EMAIL_PREFIX_SQL),
    (travel.rooms_of_type, travel.ROOMS_OF_TYPE_SQL),
    (travel.trip_revenue, travel.TRIP_REVENUE_SQL),
    (travel.longest_rank, travel.LONGEST_RANK_SQL),
    (travel.shortest_rank, travel.SHORTEST_RANK_SQL),
    (travel.hometown_trips, travel.HOMETOWN_TRIPS_SQL),
    (travel.top_traveller, travel.TOP_TRAVELLER_SQL),
    (travel.luggage_fee, travel.LUGGAGE_FEE_SQL),
    (travel.itinerary, travel.ITINERARY_SQL),
    (travel.hotel_occupancy, travel.HOTEL_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_statement(spark, data_root, size, job, sql):
    root = f"{data_root}/{size}"
    assert_same(job(spark, root), duck(root, sql))
