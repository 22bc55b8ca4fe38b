"""Overbooked rooms, trip histories and merged accounts against plain replays."""

import random
from collections import defaultdict
from datetime import date

import pytest

from ledgerflow.plans import account_merge
from tests.serial_travel import load


def settled(trips, rooms, people):
    rooms, placed, out = {r[0]: r for r in rooms}, defaultdict(list), {}
    for trip, room, leave, arrive, _, cancel in sorted(trips, key=lambda t: (t[4], t[0])):
        if cancel is not None or room not in rooms:
            continue
        free = lambda r: all(not (arrive <= back and there <= leave) for there, back in placed[r])
        hotel = rooms[room][4]
        others = [r for r in rooms.values() if hotel is not None and r[4] == hotel and r[3] >= people.get(trip, 0) and free(r[0])]
        place = room if free(room) else min(others, key=lambda r: (-r[1], r[0]), default=[None])[0]
        if place is not None:
            placed[place].append((arrive, leave))
        out[trip] = ("kept" if place == room else "unplaced" if place is None else "moved", place)
    return out


def party(links, accounts):
    known, people = {a for a, *_ in accounts}, defaultdict(int)
    for account, trip in {(a, t) for a, t, *_ in links}:
        people[trip] += account in known
    return people


def test_merged_accounts(spark):
    """Made-up addresses: two of one traveller, an unknown account, repeated links and a missing email."""
    accounts = [(5, "a@x"), (2, "A@X  "), (9, "a@x "), (4, "b@x"), (7, None), (8, None), (3, " a@x")]
    links = [(5, 1, 2), (2, 1, 1), (9, 2, 3), (4, 1, 0), (4, 1, 0), (77, 6, 1), (7, 6, 1), (8, 6, 1), (3, 1, 9)]
    out = account_merge.merge(spark.createDataFrame(accounts, "id long, email string"), spark.createDataFrame(links, "account_id long, trip_id long, luggage int"))
    rows = {k: sorted(map(tuple, df.collect()), key=str) for k, df in out.items()}
    assert rows["links"] == sorted([(2, 1, 1), (2, 2, 3), (4, 1, 0), (77, 6, 1), (7, 6, 1), (8, 6, 1), (3, 1, 9)], key=str)
    assert rows["removed"] == [(5, 2), (9, 2)] and [r[0] for r in rows["accounts"]] == [2, 3, 4, 7, 8]
