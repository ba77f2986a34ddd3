"""Shards: equal sizes, gapless slots, and the mixture of sources in each."""

from collections import Counter, defaultdict

from ledgerlake.llm.sharding import mixed_shards


def test_every_shard_has_the_mixture(table):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}" if i % 5 else None, i % 11) for i in range(1000)]
    rows += [(None, "rare", 1), (7, "s0", 7), (7, "s0", 7)]
    out = mixed_shards(table(rows, "doc_id long, source string, slot int"), "source", "doc_id", 7)
    assert out.columns == ["doc_id", "source", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(r[:2] for r in rows)
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, shards in sources.items():
        share = sum(r[1] == source for r in rows) / 7
        assert all(abs(shards[s] - share) < 2 for s in range(7))


def test_order_does_not_depend_on_partitions(table):
    rows = [(i, f"s{i % 3}") for i in range(200)]
    df = table(rows, "doc_id long, source string")
    a, b = (sorted(map(tuple, mixed_shards(x, "source", "doc_id", 5).collect())) for x in (df, df.repartition(1)))
    assert a == b


def test_no_rows_and_fewer_rows_than_shards(table):
    assert mixed_shards(table([], "doc_id long, source string"), "source", "doc_id", 4).collect() == []
    few = mixed_shards(table([(1, "a"), (2, "b")], "doc_id long, source string"), "source", "doc_id", 4).collect()
    assert len({r.shard for r in few}) == 2 and {r.slot for r in few} == {0}
