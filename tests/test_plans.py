"""Plan properties the jobs rely on at scale, read from ``explain`` output."""

import contextlib
import io

from pyspark.sql import functions as F

from ledgerlake.plans import invoices, order_feed, weather
from ledgerlake.tables import read_table


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_top_n_per_group_limits_each_group_before_the_shuffle(spark, sf001):
    plan = _plan(order_feed.top_orders_per_country(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_the_named_columns(spark, sf001):
    plan = _plan(invoices.top_customers(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,total:decimal(10,2)>" in plan


def test_lookup_filters_reach_the_parquet_scan(spark, sf001):
    feed = read_table(spark, sf001, "order_feed", "customer_id", "order_id")
    plan = _plan(feed.where(F.col("customer_id") <= 500).agg(F.count(F.lit(1))))
    assert "PushedFilters: [IsNotNull(customer_id), LessThanOrEqual(customer_id,500)]" in plan


def test_station_frames_do_not_run_one_window_per_station(spark, sf001):
    plan = _plan(weather.weather_moving_average(spark, sf001), mode="simple")
    assert "windowspecdefinition(station_id" not in plan
