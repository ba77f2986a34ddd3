"""Repair conversations with the lightest edits that make their turns alternate.

A repaired conversation is empty, or an optional system message followed by
pairs of a user and an assistant message.  Every message is kept, given
another role or deleted, and empty messages may be inserted.  Finding the
lightest edits is a search for a derivation: the item (i, state) stands for
"the messages from i on can be finished from this state", each edit deduces an
item from a later one at a price, and an agenda finalises the items from the
lightest up, as Knuth's generalisation of shortest paths does.

Long conversations are cut into blocks.  Each block states what it costs to
get from any state to any other; from these few numbers follows what lies
behind each block, and so its own edits.  So no task needs to hold more than a
block's messages, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved

#: Messages of a conversation that are searched together.
BLOCK = 1024

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}

#: Messages of equal turn and role go by so many characters of their texts.
TIE_LENGTH = 64

#: Letters of what can be wrong with a message.
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}

#: What a message that ends in the middle of a sentence adds, unless it is deleted.
TRUNCATED_PRICE = 3

#: States: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_STEPS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
_ROLES = {"u": "user", "a": "assistant"}

_NEVER = 1 << 40

#: What it costs to end in each state.
_AT_THE_END = (0, _NEVER, _NEVER, 0)

_NOT_BLANK = r"[^ \t\n\x0B\f\r]"


def _deductions(roles: str, faults: str, i: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Items that follow from (i, state), as price, edit, i and state."""
    for (before, role), after in _STEPS.items():
        if after == state and role in _ROLES:
            yield PRICE[INSERT], INSERT, i, before
    if not i:
        return
    role, fault = roles[i - 1], faults[i - 1]
    yield PRICE[DELETE], DELETE, i - 1, state
    if fault in "bd":
        return
    more = TRUNCATED_PRICE if fault == "t" else 0
    for (before, needed), after in _STEPS.items():
        if after == state:
            if role == needed:
                yield PRICE[KEEP] + more, KEEP, i - 1, before
            if needed in _ROLES:
                yield PRICE[REROLE] + more, REROLE, i - 1, before


def lightest_edits(roles: str, faults: str, behind: tuple[int, ...]) -> dict[tuple[int, int], tuple]:
    """For each item (i, state): its cost, its first edit, and the item that the edit leads to.

    ``roles`` and ``faults`` have a letter for each message; ``behind`` is the
    cost of what comes after them, by state.  Among equally light items those
    nearest to the end come first.  An edit leads from an item to one other
    item only, so among equal costs the least first letter gives the least row
    of letters.
    """
    agenda = [(cost, -len(roles), "", state, None) for state, cost in enumerate(behind) if cost < _NEVER]
    heapq.heapify(agenda)
    final: dict[tuple[int, int], tuple] = {}
    while agenda:
        cost, place, edit, state, following = heapq.heappop(agenda)
        item = (-place, state)
        if item in final:
            continue
        final[item] = (cost, edit, following)
        for price, letter, i, before in _deductions(roles, faults, *item):
            if (i, before) not in final:
                heapq.heappush(agenda, (cost + price, -i, letter, before, item))
    return final


@lru_cache(maxsize=4096)
def _crossing(roles: str, faults: str) -> list[list[int]]:
    """The cost of getting through the messages, by the state before and the state behind them."""
    ways = [lightest_edits(roles, faults, tuple(0 if s == end else _NEVER for s in range(4))) for end in range(4)]
    return [[way.get((0, begin), (_NEVER,))[0] for way in ways] for begin in range(4)]


@lru_cache(maxsize=4096)
def _ways(roles: str, faults: str, behind: tuple[int, ...]) -> list[dict]:
    """For each state before the messages, the edits from there, the state behind them and the cost to the end."""
    final, found = lightest_edits(roles, faults, behind), []
    for state in range(4):
        item, edits = (0, state), ""
        while final[item][1]:
            edits += final[item][1]
            item = final[item][2]
        found.append({"edits": edits, "state": item[1], "cost": final[0, state][0]})
    return found


def _costs_behind(blocks: list[list[list[int]]]) -> list[list[int]]:
    """For each block of a conversation, the cost of all that follows, by state."""
    found = [list(_AT_THE_END)]
    for crossing in reversed(blocks[1:]):
        found.append([min(a + b for a, b in zip(row, found[-1])) for row in crossing])
    return found[::-1]


def _states_before(blocks: list[list[dict]]) -> list[int]:
    """The state in which each block of a conversation begins."""
    found = [START]
    for ways in blocks[:-1]:
        found.append(ways[found[-1]]["state"])
    return found


def _edited(roles: str, edits: str, state: int) -> list[dict]:
    """Each edit with its new role, if any, and the number of the message that it applies to."""
    found, i = [], 0
    for edit in edits:
        role = roles[i] if edit == KEEP else None
        if edit in (REROLE, INSERT):
            role = "a" if state == USER else "u"
        if role:
            state = _STEPS[state, role]
        found.append({"edit": edit, "new_role": None if edit == KEEP else _ROLES.get(role), "message": None if edit == INSERT else i})
        i += edit != INSERT
    return found


def _rowwise(work: Callable, kind: str, *columns: str) -> Column:
    """``work`` on the values of each row, in Arrow batches."""
    arrow_type = {
        "array<array<bigint>>": pa.list_(pa.list_(pa.int64())),
        "array<int>": pa.list_(pa.int32()),
        "array<struct<edits:string,state:int,cost:bigint>>": pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32()), ("cost", pa.int64())])),
        "array<struct<edit:string,new_role:string,message:int>>": pa.list_(
            pa.struct([("edit", pa.string()), ("new_role", pa.string()), ("message", pa.int32())])
        ),
    }[kind]

    @F.arrow_udf(kind)
    def run(*arrays: pa.Array) -> pa.Array:
        return pa.array([work(*row) for row in zip(*[a.to_pylist() for a in arrays])], arrow_type)

    return run(*columns)


def _along_conversations(blocks: DataFrame, value: str, work: Callable, kind: str, name: str) -> DataFrame:
    """Add ``name``: what ``work`` makes of the values of all blocks of a conversation, for each block."""
    lists = blocks.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("p", value))).alias("found"))
    made = lists.select(F.col("found.p").alias("p"), F.col(f"found.{value}").alias("values")).withColumn(
        name, _rowwise(work, kind, "values")
    )
    return blocks.join(made.select(F.inline(F.arrays_zip("p", name))), "p")


def _numbered(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The messages in order, with ``p``, a number that grows by one within each conversation's part of a file."""
    named = messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    order = ["conversation", "turn", "role", F.left("text", F.lit(TIE_LENGTH)), F.md5("text")]
    ordered = named.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.withColumn("p", F.monotonically_increasing_id()), "messages")


def _blocks(messages: DataFrame) -> DataFrame:
    """Each block's ``roles`` and ``faults``, one letter a message, and the number of its first one."""
    firsts = messages.groupBy("conversation", "role", F.md5("text").alias("digest")).agg(F.min("p").alias("p"))
    fault = (
        F.when(~F.col("text").rlike(_NOT_BLANK), "b")
        .when(F.col("first").isNull(), "d")
        .when(~F.col("text").rlike(rf"[.!?][ \t\n\x0B\f\r]*\z"), "t")
        .otherwise("-")
    )
    letters = messages.join(firsts.select("p", F.lit(True).alias("first")), "p", "left").select(
        "conversation", "p", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"), fault.alias("fault")
    )
    in_order = F.sort_array(F.collect_list(F.struct("p", "role", "fault")))
    return (
        letters.groupBy("conversation", F.floor(F.col("p") / BLOCK).alias("block"))
        .agg(in_order.alias("found"))
        .select(
            "conversation",
            F.col("found")[0]["p"].alias("p"),
            F.array_join("found.role", "").alias("roles"),
            F.array_join("found.fault", "").alias("faults"),
        )
    )


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's messages as ``role:text`` lines, read in order without holding them."""
    kind = turns.schema["conversation"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["conversation"], batch["line"].to_pylist()))
        for _, lines in groupby(rows, lambda row: row[0].as_py()):
            conversation, line = next(lines)
            so_far = hashlib.sha256(line.encode())
            for _, line in lines:
                so_far.update(b"\n" + line.encode())
            yield conversation, so_far.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batched(digest(batches), 10_000):
            conversations = pa.array([c.as_py() for c, _ in found], found[0][0].type)
            yield pa.RecordBatch.from_arrays([conversations, pa.array([d for _, d in found])], names=["conversation", "repaired_sha256"])

    lines = turns.where(F.col("edit") != DELETE).select("conversation", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return (
        lines.repartition("conversation")
        .sortWithinPartitions("conversation", "place")
        .select("conversation", "line")
        .mapInArrow(digests, f"conversation {kind}, repaired_sha256 string")
    )


def repaired_turns(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired messages, and a report on each conversation.

    Messages count in the order of their turns, null first, and those of equal
    turn in the order of role and of the beginning of the text.  A message's first fault counts: it is
    blank, repeats an earlier one of its role, or is truncated (does not end in
    ``.``, ``!`` or ``?``).  Blank and repeated ones are always deleted.  Among
    equally light edits the row of letters that sorts first is taken.

    The first table has ``conversation, place, edit, role, text`` with a row
    for each edit; deleted messages (``D``) are listed with what they held.
    The second has ``gaps`` (turns missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles
    don't follow each other), ``cost``, ``audit`` (the letters of the edits) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines).

    A null or empty role fits nowhere and is replaced, or its message deleted;
    a null text is blank.  Messages with a null conversation form one of their
    own.  An empty table gives empty tables.  Other columns are ignored.
    """
    numbered = _numbered(messages, conversation, turn, role, text)
    blocks = saved(_blocks(numbered), "message-blocks")
    crossed = blocks.withColumn("crossing", _rowwise(_crossing, "array<array<bigint>>", "roles", "faults"))
    placed = _along_conversations(crossed, "crossing", _costs_behind, "array<array<bigint>>", "behind")
    ways = _rowwise(lambda r, f, behind: _ways(r, f, tuple(behind)), "array<struct<edits:string,state:int,cost:bigint>>", "roles", "faults", "behind")
    searched = saved(placed.drop("crossing").withColumn("ways", ways), "message-edits")
    begun = _along_conversations(searched, "ways", _states_before, "array<int>", "state")
    chosen = saved(begun.select("*", F.col("ways")[F.col("state")]["edits"].alias("edits"), F.col("ways")[F.col("state")]["cost"].alias("cost")).drop("ways"), "chosen-edits")

    edits = _rowwise(_edited, "array<struct<edit:string,new_role:string,message:int>>", "roles", "edits", "state")
    steps = chosen.withColumn("steps", edits).select("conversation", "p", F.posexplode("steps").alias("step", "made"))
    turns = steps.select(
        "conversation",
        F.struct("p", "step").alias("place"),
        "made.edit",
        "made.new_role",
        (F.col("p") + F.col("made.message")).alias("p"),
    ).join(numbered.select("p", F.col("role").alias("old_role"), "text"), "p", "left")
    turns = saved(
        turns.select(
            "conversation", "place", "edit", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ),
        "repaired-turns",
    )
    return turns, _report(numbered, chosen, turns)


def _report(numbered: DataFrame, chosen: DataFrame, turns: DataFrame) -> DataFrame:
    """What was found in each conversation and what was done about it."""
    after = F.lead("roles").over(Window.partitionBy("conversation").orderBy("p"))
    pairs = F.concat("roles", F.coalesce(F.substring(after, 1, 1), F.lit("")))
    fitting = F.regexp_count(pairs, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    count = lambda fault: F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault)))).alias(FAULTS[fault])
    edits = F.sort_array(F.collect_list(F.struct("p", "edits")))
    found = (
        chosen.withColumn("illegal", F.length(pairs) - 1 - fitting)
        .groupBy("conversation")
        .agg(
            *[count(fault) for fault in FAULTS],
            F.sum("illegal").cast("long").alias("illegal"),
            F.min_by("cost", "p").alias("cost"),
            F.array_join(edits["edits"], "").alias("audit"),
        )
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    turns_missing = numbered.groupBy(F.col("conversation").alias("c")).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
    digests = _digests(turns).withColumnRenamed("conversation", "d")
    return (
        found.join(turns_missing, F.col("conversation").eqNullSafe(F.col("c")))
        .join(digests, F.col("conversation").eqNullSafe(F.col("d")), "left")
        .select(
            "conversation",
            "gaps",
            *FAULTS.values(),
            "illegal",
            "cost",
            "audit",
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )
