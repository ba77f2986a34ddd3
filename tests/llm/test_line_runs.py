"""Removal of repeated line runs against a direct comparison of all pairs of lines."""

import random

from ledgerlake.llm.line_runs import without_repeated_runs


def expected(rows, min_chars):
    """The kept text of each (id, text), comparing every line with every earlier one."""
    docs = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    lines = [(d, n, line) for d, (_, text) in enumerate(docs) for n, line in enumerate(text.split("\n"))]
    cut = set()
    for a in range(len(lines)):
        for b in range(a):
            size = 0
            while (
                a + size < len(lines)
                and lines[a + size][0] == lines[a][0]
                and lines[b + size][0] == lines[b][0]
                and lines[a + size][2] == lines[b + size][2]
            ):
                size += 1
            if size and sum(len(x[2]) for x in lines[a : a + size]) >= min_chars:
                cut.update(range(a, a + size))
    kept = {r: [] for r in docs}
    for p, (d, _, line) in enumerate(lines):
        if p not in cut:
            kept[docs[d]].append(line)
    return {r: "\n".join(k) for r, k in kept.items()}


def test_equals_direct_comparison(table):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        lines = rng.choices(["aa", "bbb", "c", "", "dddd"], k=rng.randint(1, 12))
        if rows and rng.random() < 0.6:
            source = rng.choice(rows)[1].split("\n")
            lines[rng.randint(0, len(lines)) :] = source[rng.randint(0, len(source)) :]
        rows.append((i * 3, "\n".join(lines)))
    rows += [(200, "again\n" * 37), (201, "again\n" * 21 + "end"), (202, ""), (None, "aa\nbbb\nc"), (5, None), rows[4]]
    rng.shuffle(rows)
    for min_chars in (1, 8):
        want = expected(rows, min_chars)
        out = without_repeated_runs(table(rows, "doc_id long, text string"), min_chars=min_chars)
        got = [(r.doc_id, r.text) for r in out.collect()]
        assert sorted(got, key=str) == sorted(((i, None if t is None else want[i, t]) for i, t in rows), key=str)


def test_short_repeats_stay_and_other_columns_are_kept(table):
    passage = "a passage\nof two lines"
    rows = [(1, f"top\n{passage}\nend", "x", 9), (2, f"top\n{passage}", "y", 9), (3, passage, "z", 9)]
    out = without_repeated_runs(table(rows, "doc_id long, text string, cut string, lines_removed int"), min_chars=21)
    assert out.columns == ["doc_id", "text", "cut", "lines_removed"]
    assert sorted(map(tuple, out.collect())) == [(1, f"top\n{passage}\nend", "x", 0), (2, "", "y", 3), (3, "", "z", 2)]


def test_standing_lines_go_and_chance_repeats_stay(table):
    rows = [(i, f"Chapter {i}\nSee also:\nAll rights reserved.\nYes.\nNo. {i}\nNt onor. The of it.") for i in range(4)]
    got = {r.doc_id: r.text for r in without_repeated_runs(table(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], **{i: f"Chapter {i}\nNo. {i}" for i in (1, 2, 3)}}
    apart = [(i, f"See also:\n{i}\nYes, indeed.\n{i}") for i in range(4)]
    assert sorted(map(tuple, without_repeated_runs(table(apart, "doc_id long, text string")).collect())) == [(*r, 0) for r in apart]


def test_no_rows(table):
    assert without_repeated_runs(table([], "doc_id long, text string")).collect() == []
