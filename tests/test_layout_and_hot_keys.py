"""Reused intermediates, small reports, and joins with a very frequent key.  All rows are made up here."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import dedup
from ledgerlake.operators.joins import KeyRepeatsError
from ledgerlake.operators.layout import computed_once
from ledgerlake.plans import order_feed, order_files
from ledgerlake.sources.sinks import write_report
from ledgerlake.tables import stored


def test_intermediate_is_computed_once_and_released(spark):
    counted = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(n):
        counted.add(1)
        return n

    held = spark.sparkContext._jsc.getPersistentRDDs
    before = held().size()
    with computed_once(spark.range(100).select(seen("id").alias("n"))) as numbers:
        assert (numbers.agg(F.sum("n")).first()[0], numbers.agg(F.max("n")).first()[0]) == (4950, 99)
        assert held().size() == before + 1
    assert counted.value == 100 and held().size() == before


def test_small_report_is_one_file_without_another_shuffle(spark, work_dir):
    counts = spark.range(0, 1000, 1, 8).groupBy((F.col("id") % 50).alias("k")).count()
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert exchanges(counts.coalesce(1)) == exchanges(counts)
    write_report(counts, f"{work_dir}/report")
    assert len(glob.glob(f"{work_dir}/report/*.parquet")) == 1 and spark.read.parquet(f"{work_dir}/report").count() == 50


def tables(spark, folder, accounts):
    spark.createDataFrame([(7, "1.00")] * 60 + [(8, "2.00"), (None, "3.00"), (99, "x")], "customer_id long, amount string").write.parquet(f"{folder}/order_feed.parquet")
    spark.createDataFrame(accounts, "customer_id long, city string, updated_at int").write.parquet(f"{folder}/accounts.parquet")
    return folder


def test_account_joins_agree_however_many_accounts_are_copied(spark, work_dir, monkeypatch):
    base = tables(spark, work_dir, [(7, "Rome", 1), (7, "Oslo", 2), (7, "Oslo", 2), (8, None, 1), (9, "Bern", 1)])
    for most in (5_000_000, 1):
        monkeypatch.setattr(order_feed, "COPIED_ACCOUNTS", most)
        found = {(r.join_way, r.join_type): (r.joined_rows, int(r.amount_total)) for r in order_feed.account_join_ways(spark, base).collect()}
        assert found == {(w, t): (61, 62) if t == "inner" else (63, 65) for w in ("copied", "uncopied") for t in ("inner", "left")}


def test_two_newest_rows_of_a_customer_stop_the_join(spark, work_dir):
    base = tables(spark, work_dir, [(7, "Rome", 2), (7, "Oslo", 2)])
    with pytest.raises(KeyRepeatsError, match="7"):
        order_feed.account_join_ways(spark, base)


def test_plain_python_label_stops_at_a_missing_amount(spark, work_dir):
    with pytest.raises(Exception, match="amount is missing"):
        order_feed.labels_by_python(spark, tables(spark, work_dir, []), null_safe=False).collect()


def test_stored_keys_let_a_hot_key_be_split(spark):
    """One customer has nearly all rows; with the keys stored first, their rows are joined by several tasks."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 50 > 0, 7).otherwise(F.col("id")).alias("k"), F.md5(F.col("id").cast("string")).alias("x"))
    keys = rows.select("k").distinct()
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        split = []
        for side in (keys, stored(keys, "keys")):
            joined = rows.join(side, "k")
            joined.write.format("noop").mode("overwrite").save()
            joined.collect()
            split.append("skew=true" in joined._jdf.queryExecution().executedPlan().toString())
        assert split == [False, True]
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_totals_equal_a_plain_total_and_are_split(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feed = spark.read.parquet(f"{base}/order_feed.parquet")
    plain = {r.c: r.n for r in feed.groupBy(F.upper(F.trim("country")).alias("c")).agg(F.count("*").alias("n")).collect()}
    found = order_feed.country_totals(spark, base).collect()
    assert {r.country: r.order_rows for r in found} == plain
    assert all(r.largest_part_rows <= r.order_rows / 2 for r in found if r.order_rows >= 100)


def test_repeats_are_flagged_with_one_shuffle_of_the_rows(spark, work_dir, monkeypatch):
    """Sets below, at and above the number of copies that one task writes out together."""
    monkeypatch.setattr(dedup, "COPIES_AT_ONCE", 3)
    sets = {(None, None): 3, (1, None): 7, (1, ""): 4, (2, "b"): 1, (None, "b"): 6}
    rows = [row for row, n in sets.items() for _ in range(n)]
    spark.createDataFrame(rows, "k int, v string").repartition(4).write.parquet(f"{work_dir}/r")
    flagged = dedup.flag_repeats(spark.read.parquet(f"{work_dir}/r"))
    found = Counter(map(tuple, flagged.collect()))
    assert found == Counter({(*row, False): 1 for row in sets}) + Counter({(*row, True): n - 1 for row, n in sets.items()})
    assert "Join" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert dedup.flag_repeats(spark.createDataFrame([], "k int")).collect() == []


def test_exported_orders_are_picked_once(spark, work_dir):
    """The result holds the lines of the files without grouping the feed again."""
    t = dt.datetime(2025, 3, 1)
    rows = [
        (1, 7, " Ann", "1.5", t, "a"),
        (1, 8, "Bo", "2.00", t, "a"),
        (2, None, None, " 3", t, "a"),
        (2, 9, "Cy", "4", None, "b"),
        (3, 7, 'D"y,E', "5", t, "a"),
        (4, 7, "F", "x", t, "a"),
    ]
    schema = "order_id long, customer_id long, customer string, amount string, created_at timestamp_ntz, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{work_dir}/order_feed.parquet")
    lines = order_files.csv_export(spark, work_dir, f"{work_dir}/csv")
    at = "2025-03-01 00:00:00"
    expected = {1: f"1,8,Bo,2.00,{at}", 2: f"2,,,3.00,{at}", 3: f'3,7,"D""y,E",5.00,{at}'}
    assert {r.order_id: r.line for r in lines.collect()} == expected and lines.count() == 3
    files = [open(f).read().splitlines() for f in glob.glob(f"{work_dir}/csv/*.csv")]
    assert {f[0] for f in files} == {order_feed.ORDERS_CSV_HEADER} and sorted(x for f in files for x in f[1:]) == sorted(expected.values())
    assert "Aggregate" not in lines._jdf.queryExecution().executedPlan().toString()

MERGE_FEED = [
    # file a: a copy and a rejected row; order 3 is newer in b, which fails, and order 4 is in b only
    ("a", 1, "Ann ", "1.00"), ("a", 1, " ann", "1.0"), ("a", 2, None, "x"), ("a", 2, None, None), ("a", 3, "Cy", "3.00"),
    ("b", 3, "Cy", "4.00"), ("b", 4, "Di", "5.00"), ("b", 4, "Di", "6.00"), ("b", 4, "Di", "6"), ("b", 4, None, "6"),
    ("c", 1, None, "-2.50"), ("c", 1, None, "-2.50"), ("c", 1, None, "-2.50"),
    ("d", 9, "Ed", "?"), ("d", 9, "Ed", "?"),
]
