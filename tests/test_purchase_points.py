"""Where copied cards had paid before, and metrics kept by day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import same_bag, spark_rows, sql_rows

from paystream.operators import reports as ops
from paystream.plans import reports
from paystream.schemas import PAYMENTS
from paystream.sources import tables


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_purchase_points_match_sql(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    found = spark_rows(reports.common_purchase_points(spark, tables_dir))
    assert found and same_bag(found, sql_rows(tables_dir, reports.COMMON_PURCHASE_POINTS_SQL))


def test_purchase_points_of_one_busy_card(spark):
    # Made-up payments: card a pays at m1 many times, then abroad; card b never leaves; card c has no history.
    start = dt.datetime(2026, 11, 27, 8)
    visits = [("a", "m1", "DE", n) for n in range(50)] + [("a", "m2", "FR", 55), ("a", "m3", "FR", 56)]
    visits += [("b", "m1", "DE", 3), ("b", "m2", "DE", 4), ("c", "m4", "DE", 1), ("c", "m5", "FR", 1), (None, "m1", "DE", 1), ("a", None, "DE", 2)]
    rows = [(f"t{i}", card, None, None, merchant, country, None, None, start + dt.timedelta(minutes=at)) for i, (card, merchant, country, at) in enumerate(visits)]
    found = ops.common_purchase_points(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert [tuple(r) for r in found] == [("m1", 1, 2, 0.5, start, start + dt.timedelta(minutes=49))]


def test_range_bounds_on_day_edges(spark, scratch):
    # Made-up metrics around midnight.
    times = [dt.datetime(2026, 11, 26, 23, 59, 59), dt.datetime(2026, 11, 27), dt.datetime(2026, 11, 28)]
    rows = spark.createDataFrame([(i, t, "DE", None, "0-50", 1) for i, t in enumerate(times)], "id long, ts timestamp, country string, auth_method string, amount_bucket string, tps int")
    path = os.path.join(scratch, "tps_metrics.parquet")
    tables.write_metrics_by_day(rows, path)
    ids = lambda *bounds: sorted(r.id for r in tables.scan_tps_metrics(spark, path, *bounds).collect())
    assert ids() == [0, 1, 2]
    assert ids(times[1], times[2]) == [1]
    assert ids(None, times[1]) == [0]
    assert ids("2026-11-27 00:00:00") == [1, 2]
