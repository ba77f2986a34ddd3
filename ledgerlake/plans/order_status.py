"""Order status jobs over the update log: current status, its check, transitions and stages.

Some orders collect very many updates, so no job here gathers an order's
updates into one task: the latest update per order is a partially aggregated
``max`` over a struct, and transitions between consecutive updates use the
range-partitioned neighbour join of ``ledgerlake.operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import month_start, normalize_status
from ledgerlake.operators.dedup import latest
from ledgerlake.operators.ranking import with_neighbours, with_positions
from ledgerlake.session import new_work_dir
from ledgerlake.sources.sinks import write_parquet
from ledgerlake.tables import read_table, stored

# Process stages of an order, in the order an order moves through them.
ORDER_STAGES = (
    ("placed", 1),
    ("paid", 2),
    ("shipped", 3),
    ("delivered", 4),
    ("cancelled", 5),
    ("returned", 6),
)


def _updates(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return read_table(spark, base, "order_updates", *cols)


def latest_status(updates: DataFrame) -> DataFrame:
    """Per order: the update with the latest ``updated_at`` and the number of updates.

    A NULL time is older than any time (it sorts lowest in the struct) and
    the higher update id wins a tie.  Aggregated on each map task first, so
    an order with a very long history is reduced before the shuffle.
    """
    picked = updates.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "update_id", "status")).alias("_pick"),
        F.count(F.lit(1)).alias("update_count"),
    )
    return picked.select(
        "order_id",
        F.col("_pick.update_id").alias("update_id"),
        F.col("_pick.status").alias("status"),
        F.col("_pick.updated_at").alias("updated_at"),
        "update_count",
    )


def order_status_latest(spark: SparkSession, base: str) -> DataFrame:
    """Current status of each order with its update count."""
    return latest_status(_updates(spark, base, "order_id", "update_id", "status", "updated_at"))


def latest_status_check(spark: SparkSession, base: str) -> DataFrame:
    """Compare the latest-row pick with the plain maximum time per order; count ties at the top.

    The pick comes from ``latest_status``; the maximum and the number of
    updates sharing it come from a separate count per (order, time), so the
    two methods are independent.  ``agreeing`` equals ``orders`` when the
    pick is right.
    """
    updates = _updates(spark, base, "order_id", "update_id", "status", "updated_at")
    picked = latest_status(updates).select("order_id", F.col("updated_at").alias("picked_at"))
    per_time = (
        updates.where(F.col("updated_at").isNotNull())
        .groupBy("order_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_time.groupBy("order_id").agg(F.max(F.struct("updated_at", "n")).alias("_top")).select(
        "order_id", F.col("_top.updated_at").alias("max_at"), F.col("_top.n").alias("n_at_max")
    )
    both = picked.join(top, "order_id", "left")
    return both.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("picked_at").eqNullSafe(F.col("max_at"))).alias("agreeing"),
        F.count_if(F.col("n_at_max") >= 2).alias("tied_at_latest"),
    )


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often orders move from one status to the next, counted over consecutive updates."""
    updates = _updates(spark, base, "order_id", "update_id", "status", "updated_at").select(
        "order_id", "update_id", "updated_at", normalize_status("status").alias("status")
    )
    paired = with_neighbours(
        updates,
        ["order_id"],
        [F.col("updated_at").asc_nulls_first(), F.col("update_id").asc()],
        ["status", "update_id"],
        want_next=False,
    )
    moves = paired.where(F.col("prev_update_id").isNotNull())
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("order_id").alias("orders")
    )


def order_status_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the statuses of each order, each with the time from which and until which it held.

    Updates without a status or time are left out; of updates at the same time
    the one with the highest id counts.  Neighbours with the same status form
    one interval, and the last interval of an order has no end.
    """
    updates = _updates(spark, base, "order_id", "update_id", "status", "updated_at")
    counted = (
        updates.where("status IS NOT NULL AND updated_at IS NOT NULL")
        .groupBy("order_id", "updated_at")
        .agg(normalize_status(F.max_by("status", "update_id")).alias("status"))
    )
    placed = with_positions(counted, ["order_id", "updated_at"], "place")
    ends = placed.groupBy("order_id").agg((F.max("place") + 1).alias("end_place"))
    paired = with_neighbours(placed, ["order_id"], ["updated_at"], ["status"], want_next=False)
    starts = paired.where("prev_status IS NULL OR prev_status != status").drop("prev_status")
    intervals = with_neighbours(starts, ["order_id"], ["updated_at"], ["updated_at", "place"]).join(ends, "order_id")
    history = intervals.select(
        "order_id",
        "status",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        (F.coalesce("next_place", "end_place") - F.col("place")).alias("update_count"),
    )
    return spark.read.parquet(write_parquet(history, out_dir or new_work_dir(spark, "order-status-history")))


def order_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Orders per process stage of their current status; unknown or NULL statuses form one group.

    The stage lookup is a six-row inline table, broadcast to the join.
    """
    current = latest_status(_updates(spark, base, "order_id", "update_id", "status", "updated_at"))
    stages = spark.createDataFrame(list(ORDER_STAGES), "status STRING, stage INT")
    joined = current.select(normalize_status("status").alias("key")).join(
        F.broadcast(stages), F.col("key") == stages["status"], "left"
    )
    return joined.groupBy("stage", stages["status"]).agg(F.count(F.lit(1)).alias("orders"))


# ------------------------------------------------------------ reference SQL

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS update_count
    FROM order_updates) WHERE rn = 1)
"""

ORDER_STATUS_LATEST_SQL = f"""
WITH {_LATEST}
SELECT order_id, update_id, status, updated_at, update_count FROM latest
"""

LATEST_STATUS_CHECK_SQL = f"""
WITH {_LATEST},
mx AS (SELECT order_id, max(updated_at) AS max_at FROM order_updates GROUP BY order_id),
ties AS (SELECT u.order_id FROM order_updates u JOIN mx ON u.order_id = mx.order_id AND u.updated_at = mx.max_at
         GROUP BY u.order_id HAVING count(*) >= 2)
SELECT count(*) AS orders,
       count(*) FILTER (WHERE l.updated_at IS NOT DISTINCT FROM mx.max_at) AS agreeing,
       (SELECT count(*) FROM ties) AS tied_at_latest
FROM latest l JOIN mx USING (order_id)
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH s AS (
  SELECT order_id, lower(trim(status, ' ')) AS status,
         lag(lower(trim(status, ' '))) OVER w AS prev_status, row_number() OVER w AS pos
  FROM order_updates WINDOW w AS (PARTITION BY order_id ORDER BY updated_at ASC NULLS FIRST, update_id))
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE pos > 1 GROUP BY ALL
"""

ORDER_STAGE_COUNTS_SQL = f"""
WITH {_LATEST},
stages(status, stage) AS (VALUES ('placed', 1), ('paid', 2), ('shipped', 3), ('delivered', 4),
                                 ('cancelled', 5), ('returned', 6))
SELECT CAST(s.stage AS INTEGER) AS stage, s.status, count(*) AS orders
FROM latest l LEFT JOIN stages s ON lower(trim(l.status, ' ')) = s.status
GROUP BY ALL
"""

ORDER_STATUS_HISTORY_SQL = """
WITH u AS (
  SELECT order_id, updated_at, lower(trim(arg_max(status, update_id), ' ')) AS status FROM order_updates
  WHERE status IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL),
s AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) IS DISTINCT FROM status AS starts FROM u),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY order_id ORDER BY updated_at) AS part FROM s),
i AS (SELECT order_id, status, min(updated_at) AS valid_from, count(*) AS update_count FROM n
      GROUP BY order_id, part, status)
SELECT order_id, status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
       update_count
FROM i
"""


def backlog_daily(spark: SparkSession, base: str) -> DataFrame:
    """How many orders stood in each status at the end of each day that had updates.

    An order's last update of a day moves it from one status to another.  These
    moves are counted per day and status and added up along the days, so no
    order is repeated for the days on which nothing happened to it.
    """
    updates = read_table(spark, base, "order_updates", "update_id", "order_id", "status", "updated_at")
    known = updates.where("status IS NOT NULL AND updated_at IS NOT NULL").withColumn("status", normalize_status("status"))
    daily = latest(known.withColumn("day", F.to_date("updated_at")), ["order_id", "day"], ["updated_at", "update_id"])
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    to, of = F.struct("status", F.lit(1).alias("n")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("n"))
    moves = daily.withColumn("before", before).select("day", F.explode(F.array(to, of)).alias("move"))
    # From here on there is one row per day and status at most.
    changes = stored(moves.where("move.status IS NOT NULL").groupBy("day", "move.status").agg(F.sum("move.n").alias("n")), "status-moves")
    along = Window.partitionBy("status").orderBy("day")
    last = changes.agg(F.max("day")).scalar()
    standing = changes.select(
        "status", "day", F.sum("n").over(along).alias("orders"), F.coalesce(F.date_sub(F.lead("day").over(along), 1), last).alias("until")
    )
    each = standing.where("orders > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "status", "orders")
    return each.join(changes.select("day").distinct(), "day", "left_semi").select(F.col("day").alias("snapshot_day"), "status", "orders")


BACKLOG_DAILY_SQL = """
WITH u AS (SELECT update_id, order_id, lower(trim(status, ' ')) AS status, updated_at, CAST(updated_at AS DATE) AS day
           FROM order_updates WHERE status IS NOT NULL AND updated_at IS NOT NULL),
s AS (SELECT status, updated_at, day, lead(day) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS until FROM u),
d AS (SELECT DISTINCT day AS snapshot_day FROM u)
SELECT snapshot_day, status, count(*) AS orders
FROM d JOIN s ON day <= snapshot_day AND (until IS NULL OR until > snapshot_day) GROUP BY ALL
"""


def delivery_times(spark: SparkSession, base: str) -> DataFrame:
    """Per month in which orders were placed: how many, how many of them were delivered, and how long that took.

    Median and 90th percentile are times that occurred.  They are found by their
    position among all delivered orders sorted by month and time, so no month's
    orders are gathered in one task.
    """
    known = _updates(spark, base, "order_id", "status", "updated_at").where("updated_at IS NOT NULL")
    known = known.withColumn("status", normalize_status("status"))
    placed = known.where("status = 'placed'").groupBy("order_id").agg(F.min("updated_at").alias("placed_at"))
    placed = stored(placed.withColumn("placed_month", month_start("placed_at")), "placed-orders")
    delivered = (
        placed.join(known.where("status = 'delivered'").select("order_id", "updated_at"), "order_id")
        .where("updated_at >= placed_at")
        .groupBy("order_id", "placed_month", "placed_at")
        .agg(F.min("updated_at").alias("delivered_at"))
        .select("order_id", "placed_month", F.expr("timestampdiff(MICROSECOND, placed_at, delivered_at)").alias("taken"))
    )
    in_order = with_positions(delivered, ["placed_month", "taken", "order_id"])
    months = in_order.groupBy("placed_month").agg(F.count("*").alias("delivered_orders"), F.min("position").alias("first"))
    # The smallest time that at least so many percent of the month's orders don't exceed.
    at = lambda percent: F.col("first") + F.floor((F.col("delivered_orders") * percent + 99) / 100) - 1
    hours = lambda percent: F.max(F.when(F.col("position") == at(percent), F.col("taken") / 3.6e9))
    times = in_order.join(months, "placed_month").groupBy("placed_month", "delivered_orders").agg(
        hours(50).alias("median_hours"), hours(90).alias("p90_hours")
    )
    return (
        placed.groupBy("placed_month")
        .agg(F.count("*").alias("placed_orders"))
        .join(times, "placed_month", "left")
        .select("placed_month", "placed_orders", F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"), "median_hours", "p90_hours")
    )


DELIVERY_TIMES_SQL = """
WITH u AS (SELECT order_id, lower(trim(status, ' ')) AS status, updated_at FROM order_updates WHERE updated_at IS NOT NULL),
p AS (SELECT order_id, min(updated_at) AS placed_at FROM u WHERE status = 'placed' GROUP BY order_id),
d AS (
  SELECT order_id, placed_at, min(updated_at) FILTER (WHERE status = 'delivered' AND updated_at >= placed_at) AS delivered_at
  FROM p JOIN u USING (order_id) GROUP BY ALL),
h AS (SELECT CAST(date_trunc('month', placed_at) AS DATE) AS placed_month, (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 AS hours FROM d)
SELECT placed_month, count(*) AS placed_orders, count(hours) AS delivered_orders,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM h GROUP BY placed_month
"""
