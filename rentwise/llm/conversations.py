"""Repairing the structure of conversations with the fewest edits: Viterbi search in parallel chunks.

A repaired conversation is empty, or an optional system turn and then pairs of
user and assistant.  Turns can be kept, given another role, deleted or inserted,
each at a cost.  From the last turn to the first, the least cost of finishing is
found for each of four states (nothing yet, after system, user, assistant).

Long conversations are cut in chunks that run at the same time.  All but the
last start from guessed costs.  Chunks are then run again from the costs that
the next one found, but only until their costs differ from the last run's by the
same constant in all states: from there on, the choices are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.session import materialize

DELETE, INSERT, RENAME, CUT_OFF = 2, 5, 1, 5  # keeping is free; a turn that breaks off and isn't deleted costs CUT_OFF more
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_ROLE = ["user", "user", "assistant", "user"]  # what an inserted or renamed turn becomes in each state
FINISH = (0, 2 * INSERT, INSERT, 0)  # cost of ending a conversation in each state
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
# Turns that one chunk holds at most: 2 to the power of this.
CHUNK_BITS = 16
_LAST = (1 << 63) - 1

Costs = tuple[int, ...]


def _after(state: int) -> int:
    return FOLLOWS[state, NEXT_ROLE[state][0]]


@cache
def choose(code: str, after: Costs) -> tuple[Costs, str]:
    """The costs before a turn, less their smallest, and the first edit in each state; of equally cheap ones the first letter.

    ``code`` is the initial of the turn's role (x: any other), upper case if its text breaks off.
    """
    extra = CUT_OFF if code.isupper() else 0
    edits = []
    for state in range(4):
        options = {"D": DELETE + after[state], "R": RENAME + extra + after[_after(state)]}
        if (state, code.lower()) in FOLLOWS:
            options["K"] = extra + after[FOLLOWS[state, code.lower()]]
        edits.append(options)
    costs = [min(o.values()) for o in edits]
    for _ in range(2):  # up to two turns are inserted at a place
        costs = [min(c, INSERT + costs[_after(s)]) for s, c in enumerate(costs)]
    for state, options in enumerate(edits):
        options["I"] = INSERT + costs[_after(state)]
    first = "".join(min(e for e, cost in o.items() if cost == costs[s]) for s, o in enumerate(edits))
    return tuple(c - min(costs) for c in costs), first


def costs_before(codes: list[str], after: Costs, last_after: Costs | None, last_before: Costs | None) -> Costs:
    """The costs before a chunk from those after it; stops where they run into those of the last run."""
    for code in reversed(codes):
        if after == last_after:
            return last_before
        after = choose(code, after)[0]
        last_after = last_after and choose(code, last_after)[0]
    return last_before if after == last_after else after


def trace(codes: list[str], after: Costs, state: int) -> tuple[list[tuple[list[str], str, str | None]], int]:
    """The edits of a chunk entered in ``state`` (inserted roles, edit, new role), and the state in which it is left."""
    firsts = []
    for code in reversed(codes):
        after, first = choose(code, after)
        firsts.append(first)
    edits = []
    for code, first in zip(codes, reversed(firsts), strict=True):
        inserted = []
        while first[state] == "I":
            inserted.append(NEXT_ROLE[state])
            state = _after(state)
        edit = first[state]
        edits.append((inserted, edit, NEXT_ROLE[state] if edit == "R" else None))
        if edit != "D":
            state = _after(state) if edit == "R" else FOLLOWS[state, code.lower()]
    return edits, state


def _back(row: dict) -> list[int]:
    last = row["last_given"] and tuple(row["last_given"])
    return list(costs_before(row["codes"], tuple(row["given"]), last, row["found"] and tuple(row["found"])))


def _forth(row: dict) -> list[int]:
    return [trace(row["codes"], tuple(row["costs"]), row["given"][0])[1]]


def _settled(chunks: DataFrame, run: Callable[[dict], list[int]], first: tuple[int, ...], guess: tuple[int, ...], order: Column) -> DataFrame:
    """What each chunk is ``given`` by the one before it in ``order``, where ``run`` tells what it hands on.

    All chunks start at once, the first of a conversation from ``first`` and the
    others from ``guess``; those that were given something else than their
    neighbour then found are run again.  Only numbers pass between chunks.
    """
    numbers = lambda values: F.array(*[F.lit(v) for v in values])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r["found"] if r["given"] == r["last_given"] else run(r) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("head"), batch.column("given"), pa.array(found, pa.list_(pa.int32()))], names=["head", "given", "found"])

    along = Window.partitionBy("conv").orderBy(order)  # a row of numbers per chunk
    places = chunks.select("conv", "head")
    none = F.lit(None).cast("array<int>")
    links = places.select("head", F.when(F.row_number().over(along) == 1, numbers(first)).otherwise(numbers(guess)).alias("given"), none.alias("last_given"), none.alias("found"))
    while True:
        done = materialize(chunks.join(links, "head").mapInArrow(runs, "head long, given array<int>, found array<int>"))
        handed = F.coalesce(F.lag("found").over(along), numbers(first))
        links = places.join(done, "head").select("head", handed.alias("given"), F.col("given").alias("last_given"), "found")
        if links.where("given <> last_given").isEmpty():
            return done.select("head", "given")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every turn; turns inserted at a conversation's end stand under a place of their own."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            edits, state = trace(row["codes"], tuple(row["costs"]), row["state"])
            out += [(row["conv"], place, *e) for place, e in zip(row["places"], edits, strict=True)]
            if row["last"] and FINISH[state]:
                out.append((row["conv"], _LAST, NEXT_ROLE[state:state + 1] + ["assistant"] * (state == SYSTEM), "", None))
        kinds = [batch.schema.field("conv").type, pa.int64(), pa.list_(pa.string()), pa.string(), pa.string()]
        columns = zip(*out, strict=True) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["conv", "place", "inserted", "edit", "new_role"])


def graded_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """All turns in order with their first fault: blank, duplicate (same role and text as an earlier one) or truncated.

    Equal turns of the same number are one row with ``copies``.  ``place`` grows
    along each conversation, by turn (null first), role and text.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(f"`{id_col}`").alias("conv"), "turn", text("role").alias("role"), text("text").alias("text"))
    order = ["conv", "turn", "role", "text"]
    laid = materialize(rows.groupBy(*order).agg(F.count("*").alias("copies")).repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("place", F.monotonically_increasing_id()).withColumn("one", F.xxhash64("conv", "role", "text"))
                       .withColumn("two", F.xxhash64(F.lit(1), "conv", "role", "text")))
    repeated = materialize(laid.groupBy("one", "two").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return laid.join(repeated, ["one", "two"], "left").select("conv", "place", "turn", "role", "text", "copies", fault.alias("fault"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """The cheapest edits that give every conversation (``id_col``, turn, role, text) a right structure.

    Returns the rows of :func:`graded_turns` with ``inserted`` (roles of empty
    turns put before it), ``edit`` (K keep, R rename, D delete) and ``new_role``;
    copies beyond the first are deleted.  Turns inserted at the end have a row of
    their own with an empty edit.  Of equally cheap repairs, that with the first
    letters is taken.  Blank and duplicate turns are always deleted.  Null texts
    and roles count as empty, a null id as a conversation of its own.
    """
    graded = materialize(graded_turns(turns, id_col))
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    open_ = graded.where("fault is null or fault = 'truncated'")
    chunks = open_.groupBy("conv", F.shiftright("place", chunk_bits).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))).alias("t"))
    chunks = materialize(chunks.select("conv", F.col("t.place")[0].alias("head"), F.col("t.place").alias("places"), F.col("t.code").alias("codes")))
    both = Window.partitionBy("conv")
    ends = materialize(chunks.select("conv", "head").select(
        "head", (F.max("head").over(both) == F.col("head")).alias("last"), (F.min("head").over(both) < F.max("head").over(both)).alias("many")))
    many = materialize(chunks.join(ends.where("many").select("head"), "head", "left_semi"))
    if many.isEmpty():
        costs = many.select("head", F.lit(None).cast("array<int>").alias("costs"), F.lit(None).cast("int").alias("state"))
    else:
        costs = _settled(many, _back, FINISH, FINISH, F.desc("head")).withColumnRenamed("given", "costs")
        many = materialize(many.join(costs, "head"))
        costs = many.select("head", "costs").join(_settled(many, _forth, (START,), (ASSISTANT,), F.asc("head")).select("head", F.col("given")[0].alias("state")), "head")
    finish = F.array(*[F.lit(c) for c in FINISH])
    ready = chunks.join(ends, "head").join(costs, "head", "left").select(
        "conv", "places", "codes", "last", F.coalesce("costs", finish).alias("costs"), F.coalesce("state", F.lit(START)).alias("state"))
    kind = graded.schema["conv"].dataType.simpleString()
    edits = materialize(ready.mapInArrow(_edits, f"conv {kind}, place long, inserted array<string>, edit string, new_role string"))
    inner = graded.join(edits.drop("conv"), "place", "left").withColumn("edit", F.coalesce("edit", F.lit("D")))
    return inner.unionByName(edits.where(F.col("place") == _LAST), allowMissingColumns=True).withColumnRenamed("conv", id_col)


def repaired_turns(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_col``, ``place`` and ``part`` (their order), ``role`` and ``text``."""
    new = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    kept = F.when(F.col("edit").isin("K", "R"), F.array(new(F.coalesce("new_role", "role"), F.col("text")))).otherwise(F.array())
    added = F.transform(F.coalesce("inserted", F.array().cast("array<string>")), lambda r: new(r, F.lit("")))
    return repaired.select(id_col, "place", F.posexplode(F.concat(added, kept)).alias("part", "t")).select(id_col, "place", "part", "t.*")


class _Audit:
    """What is counted while the turns of one conversation pass by in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.turn = self.initial = None
        self.letters: list[str] = []
        self.text, self.begun = hashlib.sha256(), False

    def _say(self, role: str, text: str) -> None:
        self.text.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
        self.begun = True

    def add(self, row: dict) -> None:
        inserted, edit, copies = row["inserted"] or [], row["edit"], row["copies"] or 0
        for role in inserted:
            self._say(role, "")
        more = max(copies - 1, 0)
        self.letters.append("I" * len(inserted) + edit + "D" * more)
        self.cost += INSERT * len(inserted) + DELETE * ((edit == "D") + more) + RENAME * (edit == "R")
        if not copies:
            return
        if edit in "KR":
            self._say(row["new_role"] or row["role"], row["text"])
            self.cost += CUT_OFF * (row["fault"] == "truncated")
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.faults["blank" if row["fault"] == "blank" else "duplicate"] += more
        initial = row["role"][:1]
        self.illegal += (self.initial is not None and self.initial + initial not in ("su", "ua", "au")) + more
        self.initial = initial
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first = row["turn"] if self.first is None else self.first
            self.turn, self.distinct = row["turn"], self.distinct + 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 6 + [pa.string()] * 2
    conv, audit, kind = None, None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 9
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *kinds], strict=True)], names=["conv", *names])

    for batch in batches:
        kind, out = batch.schema.field("conv").type, []
        for row in batch.to_pylist():
            if audit is None or row["conv"] != conv:
                if audit:
                    out.append((conv, *audit.row()))
                conv, audit = row["conv"], _Audit()
            audit.add(row)
        yield batch_of(out)
    if audit:
        yield batch_of([(conv, *audit.row())])


def conversation_audits(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults, edits and a checksum of each conversation's repaired turns, from the rows of :func:`repair_conversations`.

    The checksum runs over a whole conversation in order, so its turns pass
    through one task, which holds one batch of them at a time.
    """
    kind = repaired.schema[id_col].dataType.simpleString()
    rows = repaired.withColumnRenamed(id_col, "conv").repartition("conv").sortWithinPartitions("conv", "place")
    return rows.mapInArrow(_audits, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
                           ).withColumnRenamed("conv", id_col)
