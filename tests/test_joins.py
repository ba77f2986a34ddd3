"""Joins that keep their checks: the repeat guard and the match indicator."""

import pytest

from ledgerlake.operators.joins import KeyRepeatsError, guarded_join, join_with_indicator


def test_guarded_join_refuses_a_repeated_right_key(spark):
    orders = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "customer_id int, amount int")
    accounts = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b")], "customer_id int, name string")
    with pytest.raises(KeyRepeatsError, match=r"\(1,\)"):
        guarded_join(orders, accounts, ["customer_id"])


def test_guarded_join_keeps_every_left_row_when_keys_are_unique(spark):
    orders = spark.createDataFrame([(1, 10), (2, 20), (None, 30), (3, 40)], "customer_id int, amount int")
    # NULL keys on the right may repeat: they never match.
    accounts = spark.createDataFrame([(1, "a"), (2, None), (None, "x"), (None, "y")], "customer_id int, name string")
    rows = sorted(guarded_join(orders, accounts, ["customer_id"]).collect(), key=lambda r: r.amount)
    assert [(r.customer_id, r.amount, r.name) for r in rows] == [
        (1, 10, "a"), (2, 20, None), (None, 30, None), (3, 40, None)
    ]


def test_indicator_tells_no_match_from_a_match_with_null(spark):
    left = spark.createDataFrame([(1, "l1"), (2, "l2"), (None, "ln")], "k int, lv string")
    right = spark.createDataFrame([(1, None), (3, "r3"), (None, "rn")], "k int, rv string")
    got = sorted(
        ((r.k, r.lv, r.rv, r._merge) for r in join_with_indicator(left, right, ["k"]).collect()),
        key=_null_first,
    )
    assert got == sorted([
        (1, "l1", None, "both"),
        (2, "l2", None, "left_only"),
        (3, None, "r3", "right_only"),
        (None, "ln", None, "left_only"),
        (None, None, "rn", "right_only"),
    ], key=_null_first)


def _null_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)
