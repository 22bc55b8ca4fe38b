"""A one-request-at-a-time model of the room services, used to check the bulk jobs."""

from __future__ import annotations

from decimal import Decimal


def load(spark, root):
    def rows(name):
        return spark.read.parquet(f"{root}/{name}.parquet").collect()
    return {n: rows(n) for n in ["travel_trips", "travel_requests", "travel_rooms", "travel_hotels",
                                 "travel_account_trips", "travel_accounts"]}


def replay(t, kinds=("cancel_trip", "switch_room", "room_query"), static_trips=False):
    rooms = {r.id: r for r in t["travel_rooms"]}
    hotels = {h.id: h for h in t["travel_hotels"]}
    accounts = {a.id for a in t["travel_accounts"]}
    people = {}
    for p in {(r.account_id, r.trip_id) for r in t["travel_account_trips"]}:
        if p[0] in accounts:
            people[p[1]] = people.get(p[1], 0) + 1
    trips = {r.id: {"room_id": r.room_id, "cancel_date": r.cancel_date, "arrival": r.arrival_date,
                    "return": r.return_date} for r in t["travel_trips"]}
    out = {}
    for q in sorted(t["travel_requests"], key=lambda r: r.seq):
        if q.kind not in kinds:
            continue
        if q.kind == "cancel_trip":
            if q.trip_id in trips and trips[q.trip_id]["cancel_date"] is None and not static_trips:
                trips[q.trip_id]["cancel_date"] = q.requested_at.date()
            out[q.seq] = ("accepted", None)
        elif q.kind == "switch_room":
            if q.trip_id not in trips:
                out[q.seq] = ("accepted", None)
                continue
            target = rooms.get(q.target_room_id)
            if q.target_room_id is not None and target is None:
                out[q.seq] = ("rejected", "unknown room")
                continue
            trip = trips.get(q.trip_id)
            cur_room = rooms.get(trip["room_id"]) if trip else None
            cur = cur_room.hotel_id if cur_room else None
            tgt = target.hotel_id if target else None
            if cur is not None and tgt is not None and cur != tgt:
                out[q.seq] = ("rejected", "Target room is in another hotel!")
            elif target is not None and target.beds is not None and people.get(q.trip_id, 0) > target.beds:
                out[q.seq] = ("rejected", "Not enough beds in target room!")
            else:
                if trip is not None and not static_trips:
                    trip["room_id"] = q.target_room_id
                out[q.seq] = ("accepted", None)
        else:
            best = None
            if q.hotel_id is not None and q.people is not None:
                for r in rooms.values():
                    if r.hotel_id != q.hotel_id or r.beds is None or r.beds < q.people:
                        continue
                    if q.on_date is not None and any(
                            v["room_id"] == r.id and v["cancel_date"] is None and v["arrival"] <= q.on_date <= v["return"]
                            for v in trips.values()):
                        continue
                    if best is None or (r.price, -r.id) > (best.price, -best.id):
                        best = r
            if best is None:
                out[q.seq] = ("accepted", "No rooms available")
            else:
                base = hotels[best.hotel_id].base_rate if best.hotel_id in hotels else None
                total = "" if base is None else str(((base + best.price) * q.people).quantize(Decimal("0.01")))
                out[q.seq] = ("accepted", f"Room {best.id}: {best.type} ({best.beds} beds) - ${total}")
    return out, trips
