"""Repair of conversations whose turns do not alternate.

A repaired conversation is empty or a system turn, if any, and then pairs of a
user's and an assistant's turn.  The grammar's symbols are pairs of places in
this pattern: (p, q) derives every row of turns that leads from p to q, by one
turn that is kept, given another role or deleted, by inserted turns, or by
(p, r) and (r, q).  Each cell holds its cheapest edits, spans are combined bottom-up
by length, and the whole conversation's best cell gives the edits.  As every
(p, q) can be cut at any place, one cut of each span is enough.

Turns matter to the grammar only by their kind, a letter each, so spans that
read alike share their cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from vinlake.llm.work import stored, text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Places in the pattern: at the start, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
# Kinds of turns: their role's initial (or another letter), upper case if truncated, and - for those that must go.
MUST_GO, OTHER_ROLE = "-", "x"
SHORT_SPAN = 64  # spans up to this length are remembered
BLOCK = 4096

Cell = tuple[int, str]
Cells = dict[tuple[int, int], Cell]


def best(cells: Iterable[tuple[tuple[int, int], Cell]]) -> Cells:
    found: Cells = {}
    for symbol, cell in cells:
        if symbol not in found or cell < found[symbol]:
            found[symbol] = cell
    return found


def joined(left: Cells, right: Cells) -> Cells:
    return best(
        ((p, q), (cost + more, edits + then))
        for (p, r), (cost, edits) in left.items()
        for q in PLACES
        if (r, q) in right
        for more, then in (right[r, q],)
    )


def inserted() -> Cells:
    """Places reached by inserted turns alone, which only users and assistants have."""
    closure: Cells = {(p, p): (0, "") for p in PLACES}
    one = {(p, q): (INSERT_COST, INSERT) for (p, role), q in STEPS.items() if role != "s"}
    for _ in PLACES:
        closure = best([*closure.items(), *joined(closure, one).items()])
    return closure


INSERTED = inserted()


def one_turn(kind: str) -> Cells:
    """A turn and the turns inserted around it."""
    extra = TRUNCATED_COST if kind.isupper() else 0
    edits = [((p, p), (DELETE_COST, DELETE)) for p in PLACES]
    if kind != MUST_GO:
        edits += [((p, q), (extra, KEEP)) for (p, role), q in STEPS.items() if role == kind.lower()]
        edits += [((p, q), (REROLE_COST + extra, REROLE)) for (p, role), q in STEPS.items() if role != "s"]
    return joined(joined(INSERTED, best(edits)), INSERTED)


@lru_cache(maxsize=1 << 14)
def short_span(kinds: str) -> Cells:
    if len(kinds) == 1:
        return one_turn(kinds)
    half = 1 << (len(kinds) - 1).bit_length() - 1
    return joined(short_span(kinds[:half]), short_span(kinds[half:]))


def span(kinds: str) -> Cells:
    """The cells of all turns, from short spans to long ones."""
    level = [short_span(kinds[i : i + SHORT_SPAN]) for i in range(0, len(kinds), SHORT_SPAN)] or [INSERTED]
    while len(level) > 1:
        level = [joined(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def cheapest_edits(kinds: str) -> Cell:
    """Cost of the cheapest edits and their initials in order, the first by
    letters of equally cheap ones."""
    cells = span(kinds)
    return min(cells[START, q] for q in ENDS if (START, q) in cells)


def content() -> Column:
    return F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("content")


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns without their texts: ``content`` stands for role and text, ``copy``
    counts equal ones, ``fault`` is the first that applies."""
    text = F.coalesce("text", F.lit(""))
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.select("conv_id", "turn", content(), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"), blank.alias("blank"), whole.alias("whole"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")).alias("copy")
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("whole"), "truncated")
    return rows.select("*", copy).select("conv_id", "turn", "content", "copy", "initial", fault.alias("fault"))


def faults_and_kinds(turns: DataFrame) -> DataFrame:
    """For each conversation its gaps, faults and illegal neighbours, and its
    turns' ``kinds`` in order, one letter each."""
    initial, fault = F.col("initial"), F.col("fault")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    kind = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)
    in_order = Window.partitionBy("conv_id").orderBy("turn", "content", "copy")
    place = F.row_number().over(in_order)
    rows = with_faults(turns).select(
        "conv_id", "turn", "fault", kind.alias("kind"), place.alias("place"), F.floor(place / BLOCK).alias("block"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
        (~F.concat(F.lag("initial").over(in_order), initial).isin("su", "ua", "au")).alias("illegal"),
    )

    def letters(*order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order))), lambda r: r[order[-1]]), "")

    # Letters are gathered in blocks, so that long conversations never come together row by row.
    faults = ("blank", "duplicate", "truncated")
    blocks = rows.groupBy("conv_id", "block").agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults), F.count_if("illegal").alias("illegal"),
        letters("place", "kind").alias("kinds"),
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("long")
    return blocks.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(F.sum(c).alias(c) for c in (*faults, "illegal")), letters("block", "kinds").alias("kinds")
    )


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``gaps`` (turn numbers that
    are missing), how many turns are ``blank``, a ``duplicate`` or
    ``truncated``, how many neighbours are ``illegal``, and the ``cost`` and
    initials (``audit``) of the cheapest edits.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty.  Turns are taken by number, null ones first, and those
    of one number in a fixed order of their content.
    """
    found = faults_and_kinds(turns)
    others = [c for c in found.columns if c != "kinds"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cells = [cheapest_edits(k) for k in rows.column(len(others)).to_pylist()]
            edits = pa.array([c for c, _ in cells], pa.int64()), pa.array([e for _, e in cells], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *edits], names=[*others, "cost", "audit"])

    return found.mapInArrow(run, found.select(*others, F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit")).schema)


class Repair:
    """The repaired turns of one conversation, as its turns come in order."""

    def __init__(self, conv_id, edits: str):
        self.conv_id, self.edits, self.at, self.place, self.line = conv_id, edits, 0, START, 0

    def turn(self, role: str | None, text: str) -> tuple:
        """One more turn of the result; without a role it takes that which is due."""
        role = role if role is not None else "assistant" if self.place == USER else "user"
        self.place, self.line = STEPS[self.place, role[0]], self.line + 1
        return self.conv_id, self.line, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield self.turn(None, "")

    def apply(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            yield self.turn(role if edit == KEEP else None, text)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``line`` (from 1), ``role`` and ``text`` of every repaired
    conversation, the lines of each one after another in one partition.
    ``repairs`` are those that ``plan_repairs`` gives for the same turns."""
    texts = turns.select("conv_id", "turn", content(), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plans = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("long").alias("content"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    # A conversation's plan comes before its turns: nothing but it has a null content.
    rows = plans.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.col("content").isNotNull(), "turn", "content")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in text_slices(batches):
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if role is None:
                    out += repair.inserted() if repair else ()
                    repair = Repair(conv_id, text)
                else:
                    out += repair.apply(role, text)
            yield from as_batch(out)
        yield from as_batch(list(repair.inserted()) if repair else [])

    key = turns.schema["conv_id"].dataType
    arrow = to_arrow_schema(StructType([StructField("conv_id", key)])).field(0).type

    def as_batch(out: list[tuple]) -> Iterator[pa.RecordBatch]:
        if out:
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (arrow, pa.int64(), pa.string(), pa.string()), strict=True)],
                names=["conv_id", "line", "role", "text"],
            )

    return rows.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {key.simpleString()}, line long, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the lines ``role:text`` of each
    conversation in ``repaired_turns``, read as they come."""
    key = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest, kind = None, None, None
        for batch in batches:
            ids, done, kind = batch.column("conv_id").to_pylist(), [], batch.column("conv_id").type
            for conv_id, line, role, text in zip(ids, *(batch.column(c).to_pylist() for c in ("line", "role", "text")), strict=True):
                if line == 1:
                    if digest:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if line == 1 else chr(10)}{role}:{text}".encode())
            yield batch_of(done, kind)
        if digest:
            yield batch_of([(open_id, digest.hexdigest())], kind)

    def batch_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(run, f"conv_id {key}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with ``repaired_sha256``, the digest of each repaired
    conversation (that of no bytes if nothing is left)."""
    repairs = stored(plan_repairs(turns), "repairs")
    digests = repaired_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv_id", "_id")
    joined_rows = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined_rows.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))
