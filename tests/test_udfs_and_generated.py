"""Python amount labels against the built-in rule; generated orders; load reruns."""

import decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerlake.functions.udfs import amount_category_safe_udf, amount_category_udf
from ledgerlake.operators.quality import row_differences
from ledgerlake.sources.generate import generate_orders

D = decimal.Decimal


def _amounts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, amount decimal(18,2)")


def test_python_label_equals_builtin_rule(spark):
    df = _amounts(spark, [D("149.99"), D("150.00"), D("0.00"), D("-5.00"), D("9999.99")])
    builtin = F.when(F.col("amount") >= 150, "high").otherwise("low")
    rows = df.select(amount_category_udf("amount").alias("a"), builtin.alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert sorted(r.a for r in rows) == ["high", "high", "low", "low", "low"]


def test_python_label_raises_on_missing_amount(spark):
    df = _amounts(spark, [D("10.00"), None])
    with pytest.raises(PythonException, match="amount is missing"):
        df.select(amount_category_udf("amount")).collect()


def test_null_safe_label(spark):
    df = _amounts(spark, [D("200.00"), None, D("1.00")])
    got = dict(df.select("id", amount_category_safe_udf("amount").alias("c")).collect())
    assert got == {0: "high", 1: "unknown", 2: "low"}


def test_generated_orders_are_in_range_and_repeatable(spark):
    a = generate_orders(spark, 5000, seed=7, partitions=4)
    b = generate_orders(spark, 5000, seed=7, partitions=3)
    assert row_differences(a, b) == (0, 0)
    stats = a.agg(
        F.count("*").alias("n"), F.countDistinct("order_id").alias("ids"),
        F.min("customer_id").alias("c0"), F.max("customer_id").alias("c1"),
        F.min("amount").alias("a0"), F.max("amount").alias("a1"),
        F.min("order_date").alias("d0"), F.max("order_date").alias("d1"),
    ).first()
    assert stats.n == stats.ids == 5000
    assert 1 <= stats.c0 and stats.c1 <= 1000
    assert D("10.00") <= stats.a0 and stats.a1 <= D("2000.00")
    assert stats.d0.year == 2025 and stats.d1.year == 2025


def test_salted_aggregate_equals_plain_aggregate(spark):
    from ledgerlake.operators.aggregates import salted_aggregate

    # One hot key holds most rows, as a skewed customer would.
    rows = [(1, i % 7) for i in range(3000)] + [(k, k) for k in range(2, 60)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k int, v int")
    plain = df.groupBy("k").agg(F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"), F.max("v").alias("m"))
    salted = salted_aggregate(
        df, ["k"],
        {"s": F.sum("v"), "n": F.count(F.lit(1)), "m": F.max("v")},
        {"s": F.sum, "n": F.sum, "m": F.max},
        salts=8, salt_of=F.col("v"),
    )
    assert row_differences(plain, salted.select("k", "s", "n", "m")) == (0, 0)


def test_partition_profile_shows_a_hot_key(spark):
    from ledgerlake.operators.layout import partition_profile

    # A made-up feed where key 1 holds 900 of 1000 rows.
    rows = [(1,)] * 900 + [(k,) for k in range(2, 102)]
    df = spark.createDataFrame(rows, "k int").repartition(8, "k")
    prof = partition_profile(df).collect()
    assert sum(r.rows for r in prof) == 1000
    assert prof[0].rows >= 900 and abs(sum(r.share for r in prof) - 1.0) < 1e-9


def test_partition_skew_profile_holds_the_hottest_key(spark, sf001):
    from ledgerlake.plans.order_feed import partition_skew_profile
    from ledgerlake.tables import read_table

    feed = read_table(spark, sf001, "order_feed", "customer_id")
    total = feed.count()
    hottest = feed.groupBy("customer_id").count().agg(F.max("count")).first()[0]
    prof = partition_skew_profile(spark, sf001, partitions=16).collect()
    assert len(prof) <= 16
    assert sum(r.rows for r in prof) == total
    assert prof[0].rows >= hottest
    assert [r.rows for r in prof] == sorted((r.rows for r in prof), reverse=True)
