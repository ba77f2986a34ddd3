"""The daily order archive: one folder per order day, brought up to date day by day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import landing_day
from ledgerlake.operators.quality import ReconciliationError
from ledgerlake.session import new_work_dir
from ledgerlake.sources.marks import read_mark
from ledgerlake.sources.sinks import overwrite_folders
from ledgerlake.tables import read_table


def with_order_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("order_day", F.to_date("created_at"))


def landed_after(mark: dt.date | None) -> Column:
    """Whether a row landed after the mark; without a mark, or a day in its path, it did."""
    return F.coalesce(landing_day("source_file") > F.lit(mark), F.lit(True))


def read_days(archive: DataFrame, days: Sequence[dt.date | None]) -> DataFrame:
    """The archive's rows of some order days (None: those without one), read from their folders only."""
    found = F.col("order_day").isin([d for d in days if d is not None])
    return archive.where(found | F.col("order_day").isNull() if None in days else found)


def add_to_archive(spark: SparkSession, rows: DataFrame, is_added: Column, path: str) -> DataFrame:
    """Add ``rows`` to their days' folders and return what each of these folders holds.

    ``is_added`` tells rows of this kind from all others, also inside the
    archive: what an earlier run added is replaced, so a repeated or broken run
    ends in the same archive.  The new folders are first written beside the
    archive (``<path>-days``, a new folder per run) and only then replace the
    old ones; they stay there, in case a run is lost in between.

    Returns ``order_day, rows_before, rows_added, rows_after``, the last read
    back from the archive.
    """
    rows = with_order_day(rows)
    archive = spark.read.schema(rows.schema).parquet(path)
    # One value per calendar day, however many rows there are.
    days = [r.order_day for r in rows.select("order_day").distinct().collect()]
    new = f"{path.rstrip('/')}-days/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    read_days(archive, days).where(~is_added).unionByName(rows).write.parquet(new)
    rewritten = spark.read.schema(rows.schema).parquet(new)
    overwrite_folders(rewritten, path, "order_day")

    # A new listing of the files, as the folders have changed.
    archive = spark.read.schema(rows.schema).parquet(path)
    written = rewritten.groupBy("order_day").agg(F.count_if(~is_added).alias("rows_before"), F.count_if(is_added).alias("rows_added"))
    after = read_days(archive, days).groupBy(F.col("order_day").alias("day")).agg(F.count("*").alias("rows_after"))
    return written.join(after, F.col("order_day").eqNullSafe(F.col("day")), "left").select(
        "order_day", "rows_before", "rows_added", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def archive_backfill(
    spark: SparkSession, base: str, path: str | None = None, pipeline: str = "orders_incremental"
) -> DataFrame:
    """Bring the archive up to date with rows that landed after the pipeline's mark.

    Rows often land long after their order day, so they go to many old folders;
    only these are rewritten.  With a ``path`` that holds an archive this adds
    to it; otherwise an archive of what landed up to the mark is written first.
    Returns a row for each folder that received rows.  Raises if a folder's rows
    don't add up, or if the archive and the feed differ in their number of rows.
    """
    feed = read_table(spark, base, "order_feed")
    late = landed_after(read_mark(spark, base, pipeline))
    if path is None:
        path = new_work_dir(spark, "orders-daily")
        overwrite_folders(with_order_day(feed.where(~late)), path, "order_day")
    report = add_to_archive(spark, feed.where(late), late, path)
    check_backfill(report, spark.read.schema(with_order_day(feed).schema).parquet(path), feed)
    return report


def check_backfill(report: DataFrame, archive: DataFrame, feed: DataFrame) -> None:
    off = report.where("rows_after != rows_before + rows_added").count()
    held, landed = archive.count(), feed.count()
    if off or held != landed:
        raise ReconciliationError(f"{off} folder(s) don't add up; the archive holds {held} of {landed} rows")


ARCHIVE_BACKFILL_SQL = """
WITH m AS (SELECT max(last_processed_at) AS mark FROM load_marks WHERE pipeline_name = 'orders_incremental'),
f AS (
  SELECT CAST(created_at AS DATE) AS order_day,
         mark IS NULL OR CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) > mark AS late
  FROM order_feed, m)
SELECT order_day, count(*) FILTER (WHERE NOT late) AS rows_before, count(*) FILTER (WHERE late) AS rows_added,
       count(*) AS rows_after
FROM f GROUP BY order_day HAVING count(*) FILTER (WHERE late) > 0
"""
