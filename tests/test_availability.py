"""Availability forecasts name every station, with expected values worked out by hand."""

import datetime as dt

from spokestat.operators.availability import bike_availability_forecast, rebalancing_needs

ORIGIN = dt.date(2026, 6, 7)


def _inputs(spark):
    # made-up trips: one a week from A to B at 8 o'clock on four Mondays; D was last used long before
    weeks = [dt.datetime(2026, 5, 11, 8) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [("A", "B", at, at + dt.timedelta(minutes=10)) for at in weeks]
    rows += [("D", "D", dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 9)),
             ("B", "B", dt.datetime(2026, 6, 7, 12), dt.datetime(2026, 6, 7, 12, 5))]
    trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string, started_at timestamp, ended_at timestamp")
    catalog = spark.createDataFrame([("A", 10), ("B", None), ("C", 4), ("D", 6)], "station_id string, capacity int")
    return trips, catalog


def test_forecast_covers_every_station(spark):
    rows = bike_availability_forecast(*_inputs(spark), origin=ORIGIN).collect()
    assert len(rows) == 4 * 24
    at = {(r.station_id, r.hour): (r.expected_departures, r.expected_arrivals, r.expected_bikes_available, r.reason) for r in rows}
    assert at["A", 7] == (0.0, 0.0, 5.0, None) and at["A", 8] == (1.0, 0.0, 4.0, None)
    assert at["B", 8] == (0.0, 1.0, None, "unknown capacity")
    assert at["C", 8] == at["D", 8] == (None, None, None, "no recent trips")


def test_needs_cover_every_station(spark):
    rows = {r.station_id: r for r in rebalancing_needs(*_inputs(spark), origin=ORIGIN).collect()}
    found = {k: (r.bikes_needed_at_opening, r.docks_needed_at_opening, r.feasible, r.reason) for k, r in rows.items()}
    assert found == {"A": (1, 0, True, None), "B": (0, 1, None, "unknown capacity"),
                     "C": (None, None, None, "no recent trips"), "D": (None, None, None, "no recent trips")}
