"""Weather lake: full refresh of the raw table, staging, marts, tests and per-station series.

A station holds about four years of daily rows however many stations there
are, so windows partitioned by station stay small while the station count
grows with the data.  Means and sums are computed in exact decimals on the
one-decimal measures and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_mean, exact_sum
from ledgerlake.operators.quality import accepted_values, checks_table
from ledgerlake.operators.ranking import moving_sum_count, with_neighbours
from ledgerlake.session import new_work_dir
from ledgerlake.sources import audited
from ledgerlake.tables import read_table

# The weather values the mart's accepted-values test allows (case-sensitive).
WEATHER_TYPES = ("drizzle", "fog", "rain", "snow", "sun")

MEASURES = ("precipitation", "temp_max", "temp_min", "wind")


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_obs")


def refresh_raw(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Replace the raw table in full with every landed row (repeats kept); the table folder stays."""
    audited.publish(_obs(spark, base), root, "WRITE")
    return audited.read_version(spark, root)


def staging(raw: DataFrame) -> DataFrame:
    """Typed date as ``weather_date``; station, measures and weather passed through."""
    return raw.select(
        "station_id",
        F.col("date").cast("date").alias("weather_date"),
        *MEASURES,
        "weather",
    )


def monthly_mart(staged: DataFrame) -> DataFrame:
    """Mean high, mean low and total precipitation per station and month."""
    return staged.groupBy("station_id", F.trunc("weather_date", "month").alias("month")).agg(
        exact_mean("temp_max").cast("decimal(10,2)").alias("avg_temp_max"),
        exact_mean("temp_min").cast("decimal(10,2)").alias("avg_temp_min"),
        exact_sum("precipitation").cast("decimal(12,2)").alias("total_precipitation"),
    )


def staging_tests(staged: DataFrame) -> DataFrame:
    """Violations of the staging tests: NULL date, repeated (station, date), unknown weather."""
    counts = staged.agg(
        F.count_if(F.col("weather_date").isNull()).alias("not_null_weather_date"),
        accepted_values("weather", WEATHER_TYPES).alias("accepted_values_weather"),
    )
    repeats = (
        staged.where(F.col("weather_date").isNotNull())
        .groupBy("station_id", "weather_date")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("unique_station_date"))
    )
    return checks_table(counts.crossJoin(repeats))


def weather_lake_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Refresh raw, stage, build the monthly mart as a table and record its test results."""
    root = root or new_work_dir(spark, "weather-lake")
    staged = staging(refresh_raw(spark, base, f"{root}/raw"))
    mart_path = f"{root}/weather_monthly"
    monthly_mart(staged).write.mode("overwrite").parquet(mart_path)
    staging_tests(staged).write.mode("overwrite").parquet(f"{root}/test_results")
    return spark.read.parquet(mart_path)


def weather_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily high and total precipitation per station and year."""
    obs = read_table(spark, base, "weather_obs", "station_id", "date", "temp_max", "precipitation")
    return obs.groupBy("station_id", F.year(F.col("date").cast("date")).alias("year")).agg(
        exact_mean("temp_max").cast("decimal(10,2)").alias("avg_temp_max"),
        exact_sum("precipitation").cast("decimal(14,2)").alias("total_precipitation"),
    )


def weather_moving_average(spark: SparkSession, base: str, rows: int = 7) -> DataFrame:
    """Mean of ``temp_max`` over each distinct row and the ``rows - 1`` before it, per station.

    A few stations may hold all observations, so the frame is not a window
    partitioned by station (one task per station) but ``moving_sum_count``,
    which spreads every station over all tasks.
    """
    obs = _obs(spark, base).distinct().withColumn("date", F.col("date").cast("date"))
    order = [F.col(c).asc_nulls_first() for c in ("date", "temp_max", "temp_min", "precipitation", "wind", "weather")]
    framed = moving_sum_count(
        obs, ["station_id"], order, F.col("temp_max").cast("decimal(10,1)"), rows, "_total", "_n"
    )
    total = F.col("_total").cast("decimal(30,1)")
    n = F.col("_n").cast("decimal(20,0)")
    mean = F.round(F.try_divide(total, F.nullif(n, F.lit(0).cast("decimal(20,0)"))), 2)
    return framed.select("station_id", "date", "temp_max", mean.cast("decimal(10,2)").alias("moving_avg_temp_max"))


def weather_day_over_day(spark: SparkSession, base: str) -> DataFrame:
    """Precipitation per station and present day, the previous present day's value and the change.

    The previous day comes from ``with_neighbours`` (positions and a join on
    the position), so one station's days are not gathered in one task.
    """
    obs = read_table(spark, base, "weather_obs", "station_id", "date", "precipitation")
    daily = obs.groupBy("station_id", F.col("date").cast("date").alias("date")).agg(
        F.max(F.col("precipitation").cast("decimal(10,1)")).alias("precipitation")
    )
    paired = with_neighbours(daily, ["station_id"], [F.col("date").asc_nulls_first()], ["precipitation"],
                             want_next=False)
    return paired.select(
        "station_id",
        "date",
        "precipitation",
        "prev_precipitation",
        (F.col("precipitation") - F.col("prev_precipitation")).cast("decimal(11,1)").alias("change"),
    )


def weather_type_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Observations per weather value as stored, most frequent first, with a position.

    The ranking window runs after the aggregation, over one row per weather
    value, so it is tiny whatever the data size.
    """
    counts = read_table(spark, base, "weather_obs", "weather").groupBy("weather").agg(
        F.count(F.lit(1)).alias("observations")
    )
    w = Window.orderBy(F.col("observations").desc(), F.col("weather").asc_nulls_last())
    return counts.select("weather", "observations", F.row_number().over(w).cast("int").alias("position"))


# ------------------------------------------------------------ reference SQL


def _mean_sql(col: str, over: str = "") -> str:
    """DuckDB exact mean of a one-decimal column, rounded half away from zero to 2 places.

    Works on whole tenths so no floating-point value is ever rounded.
    """
    s = f"sum(CAST(round({col} * 10) AS BIGINT)){over}"
    n = f"count({col}){over}"
    return (
        f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({s}) * ((20 * abs({s}) + {n}) // (2 * {n})) / 100 END AS DECIMAL(10,2))"
    )


WEATHER_LAKE_REFRESH_SQL = f"""
SELECT station_id, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month,
       {_mean_sql("temp_max")} AS avg_temp_max, {_mean_sql("temp_min")} AS avg_temp_min,
       CAST(sum(CAST(precipitation AS DECIMAL(10,1))) AS DECIMAL(12,2)) AS total_precipitation
FROM weather_obs GROUP BY ALL
"""

WEATHER_YEARLY_SQL = f"""
SELECT station_id, CAST(year(CAST(date AS DATE)) AS INTEGER) AS year,
       {_mean_sql("temp_max")} AS avg_temp_max,
       CAST(sum(CAST(precipitation AS DECIMAL(10,1))) AS DECIMAL(14,2)) AS total_precipitation
FROM weather_obs GROUP BY ALL
"""

_SEVEN_ROWS = """ OVER (PARTITION BY station_id
         ORDER BY CAST(date AS DATE) ASC NULLS FIRST, temp_max ASC NULLS FIRST, temp_min ASC NULLS FIRST,
                  precipitation ASC NULLS FIRST, wind ASC NULLS FIRST, weather ASC NULLS FIRST
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

WEATHER_MOVING_AVERAGE_SQL = f"""
SELECT station_id, CAST(date AS DATE) AS date, temp_max, {_mean_sql("temp_max", _SEVEN_ROWS)} AS moving_avg_temp_max
FROM (SELECT DISTINCT * FROM weather_obs)
"""

WEATHER_DAY_OVER_DAY_SQL = """
WITH d AS (SELECT station_id, CAST(date AS DATE) AS date, max(CAST(precipitation AS DECIMAL(10,1))) AS precipitation
           FROM weather_obs GROUP BY ALL)
SELECT station_id, date, precipitation, lag(precipitation) OVER w AS prev_precipitation,
       CAST(precipitation - lag(precipitation) OVER w AS DECIMAL(11,1)) AS change
FROM d WINDOW w AS (PARTITION BY station_id ORDER BY date)
"""

WEATHER_TYPE_FREQUENCY_SQL = """
SELECT weather, count(*) AS observations,
       CAST(row_number() OVER (ORDER BY count(*) DESC, weather ASC NULLS LAST) AS INTEGER) AS position
FROM weather_obs GROUP BY weather
"""
