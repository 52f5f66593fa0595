"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns may be kept, given
another role or deleted, and turns without text inserted.

The cheapest repair is a weighted parse.  A nonterminal (p, q) stands for
turns that lead from role p to role q, and its only rule is
(p, q) -> (p, r) (r, q).  A span of turns has a cell for each nonterminal with
the least (cost, audit), where the audit lists the edits' initials.  Cells
of single turns are closed under insertion; those of longer spans come from
two shorter ones, bottom-up by length.  As the roles form a regular grammar,
every way to cut a span gives the same cells, so one cut is enough, and
parts of a long conversation are parsed in different tasks.

Cells can hold the least audit, since no audit of a cell begins with an
equally cheap one: what follows would be insertions only, which cost more.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.stored import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: The roles that may follow each one, by initial.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
SOUND_ENDS = (START, ASSISTANT)
#: A turn's sign: its role's initial (x for other roles), in upper case if its text is cut off, or a digit if it must go.
INITIALS = "suax"
SIGNS = {"": "suax", "truncated": "SUAX", "blank": "1234", "duplicate": "1234"}
_INITIAL = str.maketrans("".join(dict.fromkeys(SIGNS.values())), INITIALS * 3)
#: Turns parsed by one task at a time, as a power of two.
SPAN_BITS = 12

Cells = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cells, right: Cells) -> Cells:
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (r2, q), (more, then) in right.items():
            if r == r2:
                new = (cost + more, audit + then)
                if (p, q) not in out or new < out[p, q]:
                    out[p, q] = new
    return out


def _following(role: int) -> int:
    """The role that a new turn after this one gets: only one of user and assistant may follow."""
    return ASSISTANT if role == USER else USER


@functools.cache
def _turn(sign: str) -> Cells:
    """The cells of one turn, closed under insertion before and after it."""
    closure: Cells = {(p, p): (0, "") for p in NEXT}
    for p in NEXT:
        q, cost, audit = p, 0, ""
        for _ in range(2):  # a third insertion would only repeat a role
            q, cost, audit = _following(q), cost + INSERT, audit + "I"
            closure.setdefault((p, q), (cost, audit))
    own: Cells = {(p, p): (DELETE, "D") for p in NEXT}
    if not sign.isdigit():
        extra = TRUNCATED if sign.isupper() else 0
        for p in NEXT:
            own[p, _following(p)] = (REROLE + extra, "R")
            if sign.lower() in NEXT[p]:
                own[p, NEXT[p][sign.lower()]] = (KEEP + extra, "K")
    return _join(_join(closure, own), closure)


def _combined(cells: list[Cells]) -> Cells:
    while len(cells) > 1:
        cells = [_join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@functools.lru_cache(1 << 14)
def _short_span(signs: str) -> Cells:
    return _combined([_turn(sign) for sign in signs])


def parse(signs: str) -> Cells:
    """The cells of consecutive turns; short stretches of equal signs are parsed once."""
    return _combined([_short_span(signs[i:i + 8]) for i in range(0, len(signs), 8)])


def cheapest(parts: list[Cells]) -> list[tuple[int, int, str]]:
    """(role before it, cost, audit) of each part of a whole conversation in its least repair."""

    def walk(parts: list[Cells], p: int, q: int) -> Iterator[tuple[int, int, str]]:
        if len(parts) == 1:
            yield p, *parts[0][p, q]
            return
        half = len(parts) // 2
        left, right = _combined(parts[:half]), _combined(parts[half:])
        r = min((r for r in NEXT if (p, r) in left and (r, q) in right),
                key=lambda r: (left[p, r][0] + right[r, q][0], left[p, r][1] + right[r, q][1]))
        yield from walk(parts[:half], p, r)
        yield from walk(parts[half:], r, q)

    whole = _combined(parts)
    end = min((q for q in SOUND_ENDS if (START, q) in whole), key=lambda q: whole[START, q])
    return list(walk(parts, START, end))


def edits(signs: str, role: int, audit: str) -> Iterator[tuple[int, str, str | None]]:
    """(turn, edit, new role) for every letter of an audit; insertions go with the turn after them, or else the last one."""
    turn = 0
    for letter in audit:
        new = None
        if letter == "K":
            role = NEXT[role][signs[turn].lower()]
        elif letter != "D":
            role = _following(role)
            new = ROLES[role]
        yield min(turn, len(signs) - 1), letter, new
        turn += letter != "I"


def _fault(repeated: Column) -> Column:
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    return F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of conversations given as rows of conv_id, turn, role and text.

    Turns are taken in order of turn, nulls first; of equal numbers, by role
    and then in an order that depends on the text alone.  A turn's first fault counts: blank (no text but white
    space), duplicate (role and text seen earlier in the conversation) or
    truncated (the text does not end with . ! or ?).  Blank and duplicate turns must
    be deleted.  A repair costs 2 for each new role or inserted turn, 3 for
    each deletion and 1 for each truncated turn that stays.

    The report has a row for each conversation: conv_id, gaps (numbers missing between the
    lowest and the highest turn), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost, and audit: the initials of the edits Keep, Rerole,
    Delete and Insert in order, of equally cheap repairs the first in the alphabet.
    The repaired turns have conv_id, place (ascending within a conversation), role and text.

    Null roles and texts count as empty, rows without conv_id form one
    conversation, and other columns are ignored.  A conversation may hold any part of all
    turns: a task parses at most 2 ** SPAN_BITS turns, and only cells meet.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text_hash"]
    rows = rows.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # Ascending over all partitions; the table keeps the numbers as they are.
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    of_text = ("conv_id", "role", "text")
    named = rows.select("place", F.xxhash64(*of_text).alias("a"), F.xxhash64(F.lit(1), *of_text).alias("b"))
    first = named.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    # Read back as a table of its own, so that Spark can split the partitions of very frequent turns in the join.
    again = named.join(stored(first, "repeated-turns"), ["a", "b"]).where("place > first").select("place", F.lit(True).alias("again"))
    fault = _fault(F.coalesce("again", F.lit(False)))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    sign = initial
    for name, signs in SIGNS.items():
        sign = F.when(F.col("fault") == name, F.translate(initial, INITIALS, signs)).otherwise(sign)
    marked = rows.join(again, "place", "left").withColumn("fault", fault).select("conv_id", "place", "fault", sign.alias("sign"))

    # At most 2 ** SPAN_BITS turns with neighbouring places.
    spans = marked.groupBy("conv_id", F.shiftright("place", SPAN_BITS).alias("span")).agg(
        F.sort_array(F.collect_list(F.struct("place", "sign"))).alias("turns"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in SIGNS if name])
    spans = stored(spans.select("conv_id", "span", F.col("turns.place").alias("places"), F.array_join("turns.sign", "").alias("signs"),
                                "blank", "duplicate", "truncated"), "spans")
    cells = "array<struct<p:int,q:int,cost:long,audit:string>>"
    kind = rows.schema["conv_id"].dataType.simpleString()

    def parse_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        for batch in batches:
            found = [[{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in parse(signs).items()]
                     for signs in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, fields)], ["conv_id", "span", "signs", "cells"])

    parsed = spans.select("conv_id", "span", "signs").mapInArrow(parse_spans, f"conv_id {kind}, span long, signs string, cells {cells}")

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("span")
        parts = [{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in part} for part in table["cells"].to_pylist()]
        roles, costs, audits = zip(*cheapest(parts))
        signs, before, illegal = table["signs"].to_pylist(), "", []
        for part in signs:
            initials = before + part.translate(_INITIAL)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            before = initials[-1]
        return pa.table({"conv_id": table["conv_id"], "span": table["span"], "before": pa.array(roles, pa.int32()),
                         "cost": pa.array(costs, pa.int64()), "audit": audits, "illegal": pa.array(illegal, pa.int64())})

    chosen = stored(parsed.groupBy("conv_id").applyInArrow(
        choose, f"conv_id {kind}, span long, before int, cost long, audit string, illegal long"), "repairs")

    same_span = spans["conv_id"].eqNullSafe(chosen["conv_id"]) & (spans["span"] == chosen["span"])
    repairs = spans.join(chosen, same_span).select(spans["conv_id"], spans["span"], "places", "signs", "before", "audit", "cost", "illegal",
                                                   "blank", "duplicate", "truncated")
    numbers = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = repairs.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.sort_array(F.collect_list(F.struct("span", "audit")))["audit"], "").alias("audit"))
    same_conversation = report["conv_id"].eqNullSafe(numbers["conv_id"])
    report = report.join(numbers, same_conversation).select(
        report["conv_id"], F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, places, signs, before, audit in zip(*(c.to_pylist() for c in batch.columns)):
                made = [(places[turn], step, edit, role) for step, (turn, edit, role) in enumerate(edits(signs, before, audit)) if edit != "D"]
                if made:
                    place, step, edit, role = zip(*made)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv_id] * len(made), batch.column(0).type), pa.array(place), pa.array(step, pa.int32()), pa.array(edit),
                         pa.array(role, pa.string())], ["conv_id", "place", "step", "edit", "role"])

    steps = repairs.select("conv_id", "places", "signs", "before", "audit").mapInArrow(
        apply, f"conv_id {kind}, place long, step int, edit string, role string")
    texts = rows.select("place", F.col("role").alias("own"), "text")
    repaired = steps.join(texts, "place").select(
        "conv_id", F.struct("place", "step").alias("place"), F.coalesce("role", "own").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return report, repaired
