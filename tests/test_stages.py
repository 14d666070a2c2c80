"""Reports along the routes and against settlements, on made-up rows worked out by hand or by brute force."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareway import jobs
from fareway.functions.expressions import ZERO_UUID
from fareway.plans import stages
from fareway.sources.tables import Landed

from .conftest import data_dir
from .tables import at, write_tables

DAY = "2026-04-01"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ledgers_match_one_to_one(spark, tmp_path):
    def payment(key, settlement, amount, currency="UGX", status="successful", franchise="f"):
        return {"id": key, "financial_transaction_id": settlement, "amount": amount and Decimal(amount), "currency": currency, "status": status,
                "franchise_id": franchise, "created_at": at(DAY, "10:00")}

    def settled(key, amount, currency="ugx ", status=" Settled", day="2026-04-03"):
        return {"financial_transaction_id": key, "amount": amount and Decimal(amount), "currency": currency, "status": status,
                "settled_at": day and at(day, "09:00"), "created_at": at("2026-04-02", "09:00")}

    folder = write_tables(spark, str(tmp_path), {
        "payment_transactions": [payment("a", "s1", 100), payment("b", "s1", 50), payment("c", "s2", 30, "USD"), payment("d", "s3", 70, None, franchise=ZERO_UUID),
                                 payment("e", "s4", 10, status="failed"), payment("g", None, None), payment("h", "s5", 5, "KES")],
        "financial_transactions": [settled("s1", 98), settled("s2", 30), settled("s3", None, None), settled("s4", 10, day=None), settled("s5", 5, status="pending")]})
    day, moved, created = at(DAY, "00:00").date(), at("2026-04-03", "00:00").date(), at("2026-04-02", "00:00").date()
    found = {tuple(r)[:3]: tuple(int(v) for v in tuple(r)[3:]) for r in jobs.payment_reconciliation(spark, folder).collect()}
    assert found == {("f", day, "UGX"): (3, 150, 1, 98, 52, 0, 0), ("f", day, "USD"): (1, 30, 0, 0, 30, 0, 0), ("f", day, "KES"): (1, 5, 0, 0, 5, 0, 0),
                     (None, day, "UGX"): (1, 70, 1, 0, 70, 0, 0), (None, moved, "UGX"): (0, 0, 0, 0, 0, 1, 30), (None, created, "UGX"): (0, 0, 0, 0, 0, 1, 10)}


def test_loads_between_stages_match_a_count_of_riders(spark, tmp_path):
    rng = random.Random(2)
    lists = {"r1": list("abcdea"), "r2": ["x", "y"], "r3": ["x"], "gone": list("ab"), "none": None}
    trips = [{"id": f"t{i}", "route_id": rng.choice([*lists, None])} for i in range(40)]
    boardings = [{"id": f"b{i}", "trip_id": f"t{rng.randrange(45)}", "onboard_stage_id": rng.choice("abcdexy"), "alight_stage_id": rng.choice([*"abcdexy", None]),
                  "status": rng.choice(["onboarded", " Alighted", "cancelled"]), "created_at": at(DAY, "10:00")} for i in range(900)]
    folder = write_tables(spark, str(tmp_path), {
        "trips": trips, "boarding_records": boardings,
        "routes": [{"route_id": r, "stage_ids": s and "{" + ",".join(s) + "}", "deleted_at": at(DAY, "10:00") if r == "gone" else None} for r, s in lists.items()]})
    aboard, placed = defaultdict(Counter), 0
    for b in boardings:
        route = next((t["route_id"] for t in trips if t["id"] == b["trip_id"]), None)
        way = lists.get(route) if route != "gone" else None
        if b["status"] == "cancelled" or not way or len(way) < 2 or b["onboard_stage_id"] not in way:
            continue
        start = way.index(b["onboard_stage_id"])
        if b["alight_stage_id"] in way[start + 1:]:
            placed += 1
            for section in range(start, way.index(b["alight_stage_id"], start + 1)):
                aboard[route, section][b["trip_id"]] += 1
    expected = [(r, i + 1, way[i], way[i + 1], sum(aboard[r, i].values()), len(aboard[r, i]), max(aboard[r, i].values(), default=0))
                for r, way in lists.items() if way and r != "gone" for i in range(len(way) - 1)]
    assert rows_of(jobs.route_section_loads(spark, folder)) == sorted(expected, key=str)
    t = Landed(spark, folder)
    assert stages.placed_boardings(t.boardings, t.trips, t.routes).where("left is not null").count() == placed > 20


def event(trip, sequence, stage, kind, time, **row):
    return {"id": f"{trip}{sequence}{stage}{kind}{time}", "trip_id": trip, "stage_sequence": sequence, "stage_id": stage, "event_type": kind,
            "event_time": at(DAY, time), "created_at": at(DAY, time), **row}


def test_a_stop_is_counted_once_however_often_the_bus_rolls_forward(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"stage_events": [
        event("t1", 1, "a", " Arrival", "08:00"), event("t1", 1, "a", "arrival", "08:02"), event("t1", 1, "a", "departure", "08:03"), event("t1", 1, "a", "departure", "08:05"),
        event("t1", 4, "a", "arrival", "09:00"), event("t1", 4, "a", "departure", "09:01"), event("t2", 1, "a", "arrival", "08:00"),
        event("t3", 1, "a", "arrival", "08:05"), event("t3", 1, "a", "departure", "08:04"), event("t4", 1, "b", "passing", "08:04"),
        event(ZERO_UUID, 1, "c", "arrival", "08:05"), event(None, 1, "c", "arrival", "08:05"), event("t4", None, "c", "arrival", "08:05"), event("t5", 1, "d", "departure", "08:05")]})
    assert rows_of(jobs.stop_dwell_times(spark, folder)) == [("a", 2, 180.0, 180.0, 300.0, 2), ("d", 0, None, None, None, 1)]


def test_headways_and_waits(spark, tmp_path):
    times = ["08:00", "08:10", "08:40", "08:40"]
    events = [event(f"t{i}", 1, "a", "arrival", time) for i, time in enumerate(times)]
    events += [event("t1", 1, "a", "arrival", "08:30"), event("lost", 1, "a", "arrival", "08:20"), event("t9", 1, "a", "arrival", "08:20"), event("t5", 1, "a", "arrival", "08:20")]
    trips = [{"id": f"t{i}", "route_id": "r", "direction": " Outbound"} for i in range(4)] + [{"id": "t9"}, {"id": "t5", "route_id": "r"}]
    found = rows_of(jobs.stage_headways(spark, write_tables(spark, str(tmp_path), {"stage_events": events, "trips": trips})))
    assert found == [("r", "outbound", "a", 4, pytest.approx(40 / 3), pytest.approx((100 + 900) / 80)), ("r", "unknown", "a", 1, None, None)]


def test_the_arrival_forecast_beats_the_timetable_and_sees_nothing_later(spark):
    t = Landed(spark, data_dir("sf0.01"))
    events = t.current("stage_events").cache()
    found = stages.arrival_time_forecast(events, t.trips)
    arrivals = stages.stage_arrivals(events, t.trips, ["stage_sequence"]).toPandas().sort_values(["trip_id", "stage_sequence"])
    ends = arrivals.groupby("trip_id").tail(1).set_index("trip_id")
    arrivals["minutes"] = (arrivals["trip_id"].map(ends["arrived_at"]) - arrivals["arrived_at"]).dt.total_seconds() / 60
    arrivals = arrivals[arrivals["stage_sequence"] < arrivals["trip_id"].map(ends["stage_sequence"])]
    known = arrivals[arrivals.groupby("trip_id")["arrived_at"].transform("max") < "2026-04-19"]
    known = known[known["trip_id"].map(ends["arrived_at"]) < "2026-04-19"]
    timetable = known.groupby(["route_id", "stage_sequence"])["minutes"].mean()
    result = found.toPandas()
    plain = [timetable.get((r, s), known["minutes"].mean()) for r, s in zip(result["route_id"], result["stage_sequence"])]
    assert len(result) >= 100
    assert (result["predicted_minutes"] - result["actual_minutes"]).abs().mean() <= (plain - result["actual_minutes"]).abs().mean()

    until = "2026-04-21 12:00:00"
    early = stages.arrival_time_forecast(events.where(F.col("event_time") <= F.lit(until).cast("timestamp_ntz")), t.trips)
    before = {(r.trip_id, r.stage_sequence): r.predicted_minutes for r in early.collect()}
    after = {(r.trip_id, r.stage_sequence): r.predicted_minutes for r in found.collect()}
    assert len(before) > 50 and all(after[k] == pytest.approx(v) for k, v in before.items())
