"""Members that belong together because they share a value, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.tables import stored


def _furthest(moves: DataFrame) -> DataFrame:
    """Follow the moves (``group`` goes to ``to``) to where each chain of them ends.

    Each pass doubles how far every row looks ahead.
    """
    while True:
        ahead = moves.select(F.col("group").alias("to"), F.col("to").alias("next"))
        further = stored(moves.join(ahead, "to").select("group", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "moves")
        moves = further.drop("moved")
        if further.where("moved").isEmpty():
            return moves


def linked_groups(rows: DataFrame, member: str, value: str) -> DataFrame:
    """The group of every distinct member: ``member`` under its own name, and ``group``, its smallest member.

    Members with an equal ``value`` are in one group, and so are those that only
    a chain of others connects.  A null value links nothing.  Null members are
    left out.

    All members begin as groups of their own.  In each pass, every group joins
    the smallest one that it shares a value with, whole chains of such moves at
    once.  Values that only one group has left are settled and leave the tables.
    """
    named = rows.where(F.col(member).isNotNull())
    groups = stored(named.select(member, F.col(member).alias("group")).distinct(), "groups")
    links = stored(named.where(F.col(value).isNotNull()).select(F.col(member).alias("group"), F.col(value).alias("value")).distinct(), "links")
    while True:
        spread = links.groupBy("value").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        # Stored, so that a value that very many members share can be split in the join.
        shared = stored(spread.where("least < most").drop("most"), "shared-values")
        if shared.isEmpty():
            return groups
        unsettled = stored(links.join(shared, "value"), "unsettled")
        moves = _furthest(stored(unsettled.groupBy("group").agg(F.min("least").alias("to")), "moves"))
        links = stored(unsettled.join(moves, "group").select(F.col("to").alias("group"), "value").distinct(), "links")
        groups = stored(groups.join(moves, "group", "left").select(member, F.coalesce("to", "group").alias("group")), "groups")
