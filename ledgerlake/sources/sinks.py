"""Writers: CSV, Parquet, partitioned and compacted datasets, JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line_col: str, path: str, header: str | None = None, mode: str = "error") -> str:
    """Write pre-formatted text lines, each file starting with ``header``.

    The lines are written verbatim (no further quoting); the header is the
    name of the single written column, which the CSV writer emits per file.
    """
    out = df.select(F.col(line_col).alias(header or line_col))
    (
        out.write.mode(mode)
        .option("header", header is not None)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Parquet dataset, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_report(df: DataFrame, path: str, files: int = 1, mode: str = "error") -> str:
    """Write a small result as a few files, by joining its partitions without another shuffle."""
    df.coalesce(files).write.mode(mode).parquet(path)
    return path


def write_compacted(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> str:
    """One folder per value of ``partition_col`` holding exactly one file.

    Rows are shuffled by the partition value so each folder is written by one
    task.  The number of files is then the number of values, but one very
    large value is written by a single task: use it for day-sized partitions.
    """
    df.repartition(F.col(partition_col)).write.mode(mode).partitionBy(partition_col).parquet(path)
    return path


def overwrite_folders(df: DataFrame, path: str, partition_col: str) -> str:
    """Replace the folders of the values that ``df`` holds; all other folders keep their files.

    ``df`` must not read the folders that it replaces.  Small values are written
    by one task each; a large one is split into files of the session's advisory
    partition size, so no task writes a whole hot folder.
    """
    writer = df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    return path


def write_clustered(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partitions: int | None = None,
    mode: str = "overwrite",
    bloom_filter_cols: Sequence[str] = (),
) -> str:
    """Write sorted by ``keys`` so Parquet min/max statistics prune lookups.

    This stands in for single and composite indexes: the range partitioner
    gives each file a narrow, non-overlapping range of the leading key (a hot
    key value spills over several files), and sorting within files tightens
    row-group statistics for the following keys.  Bloom filters help point
    lookups on a column that is not the leading key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_last() for k in keys]
    writer = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).write.mode(mode)
    for c in bloom_filter_cols:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return path


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Append (or overwrite) rows into a database table over JDBC.

    Every partition opens its own connection, so size the partition count to
    what the database accepts (``coalesce`` before writing when it is small).
    """
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=properties or {})
