"""Missed onward flights on a few flights made up for the test."""

from __future__ import annotations

from tarmac.plans.connections import missed_connections

SCHEMA = ("year int, month int, day int, origin_airport string, destination_airport string, "
          "scheduled_departure int, scheduled_arrival int, departure_delay int, arrival_delay int")


def missed(spark, *flights):
    df = spark.createDataFrame(flights, SCHEMA)
    return {r.airport: tuple(r)[1:] for r in missed_connections(df).collect()}


def test_an_arrival_misses_what_leaves_between_due_and_landing(spark):
    late = (2015, 1, 31, "A", "B", 2200, 30, 0, 60)  # due after midnight, in the next month
    leaving = [(2015, 2, 1, "B", "C", 20, 200, d, None) for d in (9, 10, 69, 70, None)]
    assert missed(spark, late, *leaving) == {"B": (1, 1, 2)}
    assert missed(spark, late, late, *leaving, *leaving) == {"B": (2, 2, 8)}


def test_delays_over_days_and_flights_that_leave_early(spark):
    late = (2015, 3, 1, "A", "B", 1000, 1200, 0, 3000)
    leaving = [(2015, 3, d, "B", "C", 1210, 1300, -5, 0) for d in (1, 2, 3, 4)]
    assert missed(spark, late, *leaving) == {"B": (1, 1, 3), "C": (4, 0, 0)}


def test_odd_rows_are_left_out(spark):
    leaving = (2015, 3, 1, "B", "C", 1210, 1300, 0, None)
    odd = [(2015, 2, 30, "A", "B", 1000, 1200, 0, 60), (2015, 3, 1, "B", "B", 1000, 1200, 0, 60),
           (2015, 3, 1, None, "B", 1000, 1200, 0, 60), (2015, 3, 1, "A", "B", 1060, 1200, 0, 60),
           (2015, 3, 1, "A", "B", 1000, 2400, 0, 60), (None, 3, 1, "A", "B", 1000, 1200, 0, 60)]
    assert missed(spark, leaving, *odd) == {}
    assert missed(spark, leaving, (2015, 3, 1, "A", "B", 1000, 1200, 0, -60)) == {"B": (1, 0, 0)}
