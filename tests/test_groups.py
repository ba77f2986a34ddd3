"""Groups of members that share values; all rows are made up here."""

import datetime as dt
import random
import re

import pytest

from ledgerlake.operators.dedup import latest
from ledgerlake.operators.groups import linked_groups
from ledgerlake.operators.orders import current_orders


def brute_groups(rows):
    """Merge sets of members until no two of them share a value."""
    groups = [({m}, {v} - {None}) for m, v in rows if m is not None]
    merged = True
    while merged:
        merged = False
        for i, (members, values) in enumerate(groups):
            for j in range(len(groups) - 1, i, -1):
                if groups[j][0] & members or groups[j][1] & values:
                    members |= groups[j][0]
                    values |= groups[j][1]
                    del groups[j]
                    merged = True
    return {m: min(members) for members, _ in groups for m in members}


def found(spark, rows):
    out = linked_groups(spark.createDataFrame(rows, "id long, email string"), "id", "email").collect()
    assert len({r.id for r in out}) == len(out)
    return {r.id: r.group for r in out}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_links(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, *"abcdefghijklmnopqrstuvwxyzABCDEFGHIJ"])) for _ in range(70)]
    assert found(spark, rows) == brute_groups(rows)


def test_long_chain_in_any_order(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    rows = [(m, f"v{i + k}") for i, m in enumerate(order) for k in (0, 1)]
    assert found(spark, rows) == dict.fromkeys(range(200), 0)


def test_value_of_nearly_all_and_no_rows(spark):
    rows = [(i, "shared") for i in range(1, 500)] + [(1, "x"), (0, "x"), (900, None), (901, "y"), (901, "y")]
    assert found(spark, rows) == dict.fromkeys(range(500), 0) | {900: 900, 901: 901}
    assert found(spark, []) == {}


def test_newest_rows_are_packed_without_repeats(spark):
    """Tasks sort the packed rows in memory, so a column that is ordered by is in them once."""
    rows = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (2, None, "z"), (1, "b", "y")], "k long, at string, v string")
    newest = latest(rows, ["k"], ["at"])
    assert sorted(map(tuple, newest.collect())) == [(1, "b", "y"), (2, None, "z")] and newest.columns == rows.columns
    packed = re.search(r"max\(struct\((.*?)\)", newest._jdf.queryExecution().analyzed().toString()).group(1)
    assert packed.count("at#") == 1 and packed.count("v#") == 1


@pytest.mark.parametrize("columns", [["customer"], ["customer", "status"]])
def test_current_orders_pack_the_raw_amount_only_to_decide(spark, columns):
    """Of versions with an equal amount, the greater raw text wins before a later column is compared."""
    at = dt.datetime(2025, 3, 1)
    rows = [(1, "a", "5.0", at, "f", "x"), (1, "a", "5.00", at, "f", "w"), (1, "a", " 9", at, "e", "z"), (2, None, "1", at, "f", None), (3, "b", "n", at, "f", "x")]
    feed = spark.createDataFrame(rows, "order_id long, customer string, amount string, created_at timestamp_ntz, source_file string, status string")
    newest = current_orders(feed if "status" in columns else feed.drop("status"))
    expected = {1: {"customer": "a", "status": "w"}, 2: {"customer": None, "status": None}}
    found = {r.order_id: r for r in newest.collect()}
    assert {k: [r[c] for c in columns] for k, r in found.items()} == {k: [v[c] for c in columns] for k, v in expected.items()}
    assert {k: str(r.amount) for k, r in found.items()} == {1: "5.00", 2: "1.00"}
    packed = re.search(r"max\(struct\((.*?)\)", newest._jdf.queryExecution().analyzed().toString()).group(1)
    assert [packed.count(f"{c}#") for c in ("created_at", "source_file", "amount_value", "amount")] == [1, 1, 1, len(columns) - 1]
