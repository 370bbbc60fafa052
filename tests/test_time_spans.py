"""Missing usage as spans, and VDC costs by the owner at the time."""

from datetime import datetime, timedelta
from decimal import Decimal

from meterbill.operators.ownership import costs_by_owner, holdings
from meterbill.operators.refetch import missing_spans

DAY = datetime(2024, 1, 1)


def hour(n, minute=0):
    return DAY + timedelta(hours=n, minutes=minute)


def test_spans_lie_between_received_slices(spark):
    entities = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (1, 9)], "server_id long, entity_id long")
    # Repeated, outside the period, off the grid, and of an entity nobody asked about.
    got = [(1, 7, 1), (1, 7, 1), (1, 7, 2), (1, 7, 5), (1, 8, -1), (1, 8, 6), (2, 7, 3)] + [(1, 9, n) for n in range(6)]
    received = spark.createDataFrame([(s, e, hour(n)) for s, e, n in got] + [(1, 8, hour(3, 5))],
                                     "server_id long, entity_id long, period_start timestamp")
    spans = missing_spans(entities, received, hour(0), hour(6), timedelta(hours=1))
    assert sorted(map(tuple, spans.collect())) == [
        (1, 7, hour(0), hour(1), 1), (1, 7, hour(3), hour(5), 2), (1, 8, hour(0), hour(6), 6)]


def test_a_returning_owner_gets_a_new_holding(spark):
    listings = spark.createDataFrame([(1, 7, org, hour(n)) for n, org in enumerate([5, 5, 6, 6, 5])],
                                     "server_id long, vdc_id long, org_id long, listed_at timestamp")
    rows = spark.createDataFrame(
        [(1, 7, t, Decimal(c)) for t, c in [(hour(-9), 1), (hour(1, 59), 2), (hour(2), 4), (hour(4), 8), (None, 16)]],
        "server_id long, vdc_id long, stat_time timestamp, cost decimal(20,12)")
    found = sorted(map(tuple, costs_by_owner(holdings(listings), rows).collect()), key=lambda r: r[5])
    assert found == [(1, 7, 5, None, hour(2), 3), (1, 7, 6, hour(2), hour(4), 4), (1, 7, 5, hour(4), None, 8)]
    none = costs_by_owner(holdings(listings), rows.limit(0)).collect()
    assert [r.cost for r in none] == [0, 0, 0]
