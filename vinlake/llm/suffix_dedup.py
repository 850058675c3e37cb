"""Removal of long passages that occur more than once.

Every byte inside a string of ``LENGTH`` bytes that also starts elsewhere is
removed.  Three steps keep the work in proportion to what repeats:

1. Each string of ``LENGTH`` bytes is assigned to an anchor, the 64-byte piece of
   least hash within it.  Neighbouring strings with one anchor form a segment.
   Equal strings have equal anchors, so only segments of one anchor can share
   any.  Segments are compared by hash: equal ones are repeated as a whole.
2. Different segments of one anchor go, once each, into a run-length index: the
   Burrows-Wheeler transform of their text, reduced to its runs.  How far a
   suffix matches its neighbours in sorted order is measured at the ends of runs
   only; streamed along the text, these lengths give those of all other
   suffixes, as a match shrinks by one byte a step.
3. What repeats is brought back to the documents and cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.near_dedup import mix
from vinlake.llm.work import as_binary, flat_bytes, intermediate_files, map_texts, stored, text_slices

LENGTH = 200
ANCHOR = 64
INDEX_BYTES = 1 << 19  # about so much text in one run-length index
BLOCK = 3000  # segments; of an anchor with more, every two blocks meet
PLACE = np.uint64((1 << 28) - 1)  # room for a position beside a hash
FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
SEPARATOR = 0xFF  # never a byte of UTF-8
DEPTH = 2 * LENGTH  # longer than any segment


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def segments(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first string's place in the text, number of strings, anchor
    hash and text hash of every segment.  ``starts`` as from ``flat_bytes``."""
    n = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none, none
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * powers(FACTOR, len(data)), out=sums[1:])
    back = powers(INVERSE, len(data) + 1)
    pieces = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    least = pieces & ~PLACE | np.arange(len(pieces), dtype=np.uint64)
    reach, width = 1, LENGTH - ANCHOR + 1
    while reach < width:  # the least of the next `width` pieces, the first of equal ones
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & PLACE).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    whole = np.arange(n) + LENGTH <= ends
    text_start = np.repeat(starts[:-1], np.diff(starts))[:n]
    new = whole & np.append(True, (anchor[1:] != anchor[:-1]) | (text_start[1:] != text_start[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(0, np.cumsum(whole))[np.append(first, n)])
    end = first + count - 1 + LENGTH
    text_hash = mix((sums[end] - sums[first]) * back[first] + count.astype(np.uint64))
    text = np.searchsorted(starts, first, side="right") - 1
    return text, first - starts[text], count, pieces[anchor[first]].view(np.int64), text_hash.view(np.int64)


def segment_rows(docs: DataFrame) -> DataFrame:
    """The segments of all documents (``doc_key``, ``text``)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=1 << 18):
            text, start, strings, anchor, content = segments(*flat_bytes(rows.column("text")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_key").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int16)), pa.array(anchor), pa.array(content)],
                names=["doc_key", "start", "strings", "anchor", "content"],
            )

    return map_texts(docs, run, "doc_key long, start int, strings short, anchor long, content long")


def sorted_places(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, equal ones by place, and the keys in this order.
    Keys of ``width`` bits that leave room for a place are sorted with it."""
    bits = len(keys).bit_length()
    if width + bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    both = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64((1 << bits) - 1)).astype(np.int64), both >> np.uint64(bits)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first ``DEPTH`` bytes, by doubling ranks."""
    known, bits = 5, len(text).bit_length()
    padded = np.append(text, np.zeros(known, np.uint8)).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(known):
        key = key << np.uint64(8) | padded[i : i + len(text)]
    order, key = sorted_places(key, 8 * known)
    while True:
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.append(np.uint64(1), key[1:] != key[:-1]), dtype=np.uint64)
        if known >= DEPTH or rank[order[-1]] == len(text):
            return order
        step = min(known, DEPTH - known)
        after = np.append(rank[step:], np.zeros(step, np.uint64))
        order, key = sorted_places(rank << np.uint64(bits) | after, 2 * bits)
        known += step


def match_lengths(text: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string without separator
    that starts there and also elsewhere in ``text``, which ends with one."""
    order = suffix_order(text)
    before = text[order - 1]  # the transform
    # Where its runs begin; separators, which match nothing, form none.
    heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == SEPARATOR)) + 1
    longest = np.zeros(len(text), np.int64)
    upper, lower = order[heads - 1], order[heads]
    for own, other in ((lower, upper), (upper, lower)):
        matched, live = np.zeros(len(own), np.int64), np.arange(len(own))
        while len(live):
            letter = text[own[live] + matched[live]]
            live = live[(letter == text[other[live] + matched[live]]) & (letter != SEPARATOR)]
            matched[live] += 1
        sample = np.zeros(len(text), np.int64)
        sample[own] = matched + own
        longest = np.maximum(longest, np.maximum.accumulate(sample) - np.arange(len(text)))
    return longest


def repeated_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings within the group's segments that other segments hold too."""
    lengths = group["bytes"].map(len).to_numpy()
    text = np.frombuffer(bytes([SEPARATOR]) + bytes([SEPARATOR]).join(group["bytes"]) + bytes([SEPARATOR]), np.uint8)
    begins = np.cumsum(lengths + 1) - lengths
    long = np.zeros(len(text) + 1, bool)
    long[:-1] = match_lengths(text) >= LENGTH
    edges = np.flatnonzero(long[1:] != long[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    row = np.searchsorted(begins, first, side="right") - 1
    return pd.DataFrame(
        {"anchor": group["anchor"].to_numpy()[row], "content": group["content"].to_numpy()[row], "first": first - begins[row], "end": end - begins[row]}
    )


def repeats(docs: DataFrame) -> DataFrame:
    """``doc_key`` and ``spans`` (first byte, end) to remove, overlapping and in
    no order, for documents that have any."""
    with intermediate_files(docs.sparkSession):
        return stored(repeated_spans(docs, shared_segments(docs)), "spans", keep=True)


def shared_segments(docs: DataFrame) -> DataFrame:
    """The segments whose anchor occurs more than once; most do not."""
    with intermediate_files(docs.sparkSession):
        rows = stored(segment_rows(docs), "segments")
        # Stored first: a join splits a hot anchor only where neither side is being aggregated.
        shared = stored(rows.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
        found = stored(rows.join(shared, "anchor"), "shared-segments", keep=True)
    return found


def repeated_spans(docs: DataFrame, rows: DataFrame) -> DataFrame:
    distinct = rows.groupBy("anchor", "content").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("doc_key", "start", "strings")))
    distinct = stored(distinct, "distinct-segments")
    mixed = stored(distinct.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1"), "mixed-anchors")
    compared = stored(distinct.join(mixed, "anchor"), "mixed-segments")
    total = compared.agg(F.sum(F.col("strings") + LENGTH)).first()[0] or 0
    wanted = compared.groupBy("doc_key").agg(
        F.collect_list(F.struct("anchor", "content", "segments", "start", (F.col("strings") + LENGTH - 1).alias("bytes"))).alias("wanted")
    )
    cut = "transform(wanted, w -> struct(w.anchor, w.content, w.segments, substring(cast(text as binary), w.start + 1, w.bytes) as bytes))"
    pieces = docs.join(wanted, "doc_key").select(F.explode(F.expr(cut)).alias("s")).select("s.*")
    blocks = F.ceil(F.col("segments") / BLOCK).cast("int")
    grouped = (
        pieces.withColumn("own", F.pmod("content", blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("part", F.when(blocks == 1, F.pmod("anchor", F.lit(1 + total // INDEX_BYTES))).otherwise(F.col("anchor")))
        .select("anchor", "content", "bytes", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    found = grouped.groupBy("part", "i", "j").applyInPandas(repeated_strings, "anchor long, content long, first int, end int")
    whole = distinct.where("n > 1").select("anchor", "content", F.lit(0).alias("first"), F.col("strings").cast("int").alias("end"))
    marks = whole.unionByName(found)
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end") + LENGTH - 1).alias("end"))
    return rows.join(marks, ["anchor", "content"]).groupBy("doc_key").agg(F.collect_list(span).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (of the UTF-8 text), ``removed`` (array of
    first byte and end, in order) and ``kept`` (the remaining bytes), replacing
    such columns.

    A null or empty text has no bytes, and texts under ``LENGTH`` bytes stay as
    they are.  A string counts as repeated wherever else it starts, in the same
    document too; repeated rows repeat each other's texts.
    """
    docs = docs.drop("n_bytes", "removed", "kept").withColumn(text, F.coalesce(F.col(text), F.lit("")))
    # Rows alike in all of this are cut alike, so they may share a key.
    key = F.xxhash64(*(F.col(c) for c in ("doc_id", text) if c in docs.columns)).alias("doc_key")
    found = repeats(docs.select(key, F.col(text).alias("text")))
    keyed = docs.withColumn("_key", key).join(found.withColumnRenamed("doc_key", "_key").withColumnRenamed("spans", "_spans"), "_key", "left").drop("_key")
    others = [c for c in keyed.columns if c != "_spans"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text, limit=1 << 18):
            data, starts = flat_bytes(rows.column(rows.schema.get_field_index(text)))
            spans = rows.column(rows.schema.get_field_index("_spans"))
            flat = spans.flatten()
            owner = np.repeat(np.arange(len(rows)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, flat.field("first").to_numpy() + starts[owner], 1)
            np.add.at(depth, flat.field("end").to_numpy() + starts[owner], -1)
            gone = np.cumsum(depth[:-1]) > 0
            begin = gone.copy()
            begin[1:] &= ~gone[:-1]
            filled = starts[:-1][np.diff(starts) > 0]
            begin[filled] = gone[filled]  # a run ends with its text
            first = np.flatnonzero(begin)
            owner = np.searchsorted(starts, first, side="right") - 1
            held = np.append(0, np.cumsum(gone))
            stop = np.minimum(np.append(first[1:], len(data)), starts[owner + 1])
            end = first + held[stop] - held[first]
            runs = pa.StructArray.from_arrays([pa.array(first - starts[owner]), pa.array(end - starts[owner])], names=["first", "end"])
            per_text = np.append(0, np.cumsum(np.bincount(owner, minlength=len(rows)))).astype(np.int32)
            kept = np.diff(starts) - np.diff(held[starts])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(rows.schema.get_field_index(c)) for c in others), pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(per_text), runs), as_binary(data[~gone], kept)],
                names=[*others, "n_bytes", "removed", "kept"],
            )

    new = "cast(0 as long) as n_bytes", "array(struct(cast(0 as long) as first, cast(0 as long) as end)) as removed", "cast('' as binary) as kept"
    return map_texts(keyed, run, docs.selectExpr(*(f"`{c}`" for c in others), *new).schema)
