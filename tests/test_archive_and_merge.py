"""The daily archive and the merge of users into accounts, on whole tables and on small rows made up here."""

import datetime as dt
import glob
import os

import pytest
from ledgerlake.operators.quality import ReconciliationError, require_same_rows
from ledgerlake.plans import accounts_merge, order_archive
from ledgerlake.plans.order_archive import add_to_archive, read_days
from tests.compare import assert_same

FEED = "order_id long, created_at timestamp_ntz, source_file string"


def landed(order, day, landing):
    return order, day and dt.datetime.fromisoformat(f"{day}T12:00"), f"raw/orders/{landing}/orders-1.csv"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(order_archive.archive_backfill(spark, base), base, order_archive.ARCHIVE_BACKFILL_SQL)
    assert_same(accounts_merge.accounts_api_merge(spark, base), base, accounts_merge.ACCOUNTS_API_MERGE_SQL)


def files(path):
    return {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{path}/order_day=*")}


def test_backfill_rewrites_only_the_days_that_receive_rows(spark, work_dir):
    start = [landed(1, "2024-01-01", "2024-01-01"), landed(2, "2024-01-02", "2024-01-02"), landed(3, None, "2024-01-02")]
    late = [landed(4, "2024-01-02", "2024-02-01"), landed(4, "2024-01-02", "2024-02-01"), landed(5, "2024-01-09", "2024-02-02"), landed(6, None, "2024-02-02")]
    is_late = order_archive.landed_after(dt.date(2024, 1, 31))
    assert add_to_archive(spark, spark.createDataFrame(start, FEED), ~is_late, _empty(spark, work_dir)).count() == 3
    before = files(work_dir)
    added = spark.createDataFrame(late, FEED)
    for _ in range(2):  # a repeated run ends in the same archive
        report = {r.order_day: tuple(r)[1:] for r in add_to_archive(spark, added, is_late, work_dir).collect()}
        assert report == {dt.date(2024, 1, 2): (1, 2, 3), dt.date(2024, 1, 9): (0, 1, 1), None: (1, 1, 2)}
        held = spark.read.parquet(work_dir).select("order_id", "created_at", "source_file").collect()
        assert sorted(map(tuple, held), key=str) == sorted(start + late, key=str)
    after = files(work_dir)
    assert after["order_day=2024-01-01"] == before["order_day=2024-01-01"]
    assert after["order_day=2024-01-02"] != before["order_day=2024-01-02"]


def _empty(spark, path):
    order_archive.overwrite_folders(order_archive.with_order_day(spark.createDataFrame([], FEED)), path, "order_day")
    return path


def test_single_days_are_read_from_their_folders_only(spark, work_dir):
    rows = [landed(i, f"2024-01-0{i}", "2024-01-09") for i in (1, 2, 3)]
    order_archive.overwrite_folders(order_archive.with_order_day(spark.createDataFrame(rows, FEED)), work_dir, "order_day")
    for broken in glob.glob(f"{work_dir}/order_day=2024-01-03/*.parquet"):
        with open(broken, "wb") as file:
            file.write(b"no parquet")
    schema = order_archive.with_order_day(spark.createDataFrame(rows, FEED)).schema
    archive = spark.read.schema(schema).parquet(work_dir)
    found = read_days(archive, [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None])
    assert sorted(r.order_id for r in found.collect()) == [1, 2]
    with pytest.raises(Exception, match="2024-01-03"):
        archive.collect()


def test_missing_rows_in_the_archive_are_noticed(spark):
    report = spark.createDataFrame([(1, 1, 2)], "rows_before long, rows_added long, rows_after long")
    with pytest.raises(ReconciliationError, match="2 of 3"):
        order_archive.check_backfill(report, spark.range(2), spark.range(3))


def test_repeats_count_when_tables_are_compared(spark):
    one = spark.createDataFrame([(1, None)], "a int, b string")
    require_same_rows(one, one, "same")
    with pytest.raises(ReconciliationError):
        require_same_rows(one, one.union(one), "a repeat")
