"""Packing of token sequences into fixed-length training sequences.

Documents longer than a sequence are cut; the pieces' lengths are counted, and
the counts (at most one per possible length) are packed by bin completion: the
largest piece left is put with each undominated set of pieces that fill its
sequence, least waste first, and branches that cannot beat the best packing
found so far are dropped.  A filling is first used as often as the counts allow,
so the search depends on the number of different lengths, not on the documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vinlake.llm.tokens import WordTokenizer
from vinlake.llm.work import map_texts, ranges, stored, text_slices, with_row_key

SEQUENCE = 2048
LANES = 128  # pieces of one length are numbered in so many separate groups
SEARCH_STEPS = 20_000

Filling = tuple[int, list[int]]  # how many sequences, and the lengths in each


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers) of every document's ids with ``end_id`` after them,
    cut where they exceed ``size``.  Null texts count as empty; ``tokenizer`` is
    the path of the tokenizer's file."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(definition)
        for rows in text_slices(batches):
            flat, counts = encoder.encode(rows.column("text"))
            flat = np.insert(flat, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = ranges(np.zeros(len(counts), np.int64), pieces)
            length = np.minimum(size, counts[doc] - piece * size)
            ends = np.append(0, np.cumsum(length * 4)).astype(np.int32)
            ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(length), ids],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return map_texts(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: np.ndarray, size: int) -> list[Filling]:
    """Each sequence takes the largest piece left that fits, again and again."""
    counts, out = counts.copy(), []
    while counts.any():
        filling = largest_first(counts, size)
        times = min(counts[n] // filling.count(n) for n in set(filling))
        np.subtract.at(counts, filling, times)
        out.append((int(times), filling))
    return out


def largest_first(counts: np.ndarray, room: int) -> list[int]:
    left, filling = counts.copy(), []
    while room > 0 and len(fits := np.flatnonzero(left[: room + 1])):
        filling.append(int(fits[-1]))
        left[fits[-1]] -= 1
        room -= int(fits[-1])
    return filling


def spread_up(sums: int, by: int) -> int:
    """The set ``sums`` (bit n for a member n) with up to ``by`` added to each."""
    reach = 0
    while reach < by:
        step = min(reach + 1, by - reach)
        sums |= sums << step
        reach += step
    return sums


def completions(counts: list[int], room: int, waste: int) -> Iterator[list[int] | None]:
    """Every undominated set of pieces for ``room`` that leaves at most ``waste``
    of it empty, fullest sets first; None wherever a branch was given up.

    A set is dominated if a piece outside could take the place of some of its
    pieces, or of none, that are together no longer: what it replaces would fit
    where that piece lies.  Sums of lengths are kept as the bits of a number.
    """
    if room == 0 or counts[room]:
        yield [room] if room else []
        return
    lengths = [n for n in range(1, room) if counts[n]]
    for n in reversed(lengths):  # nothing dominates two pieces of exactly this length
        if 2 * n >= room and counts[room - n] > (2 * n == room):
            yield [n, room - n]
    every = (1 << (room + 1)) - 1
    reach = [1]  # reach[i]: the sums that the i shortest lengths can make
    for n in lengths:
        sums, copies, part = reach[-1], min(counts[n], room // n), 1
        while copies:
            part = min(part, copies)
            sums |= sums << (part * n) & every
            copies -= part
            part *= 2
        reach.append(sums)

    def sets(target: int, below: int, chosen: list[int], one: int, more: int, outside: int, empty: int) -> Iterator[list[int] | None]:
        """Sets that add lengths before ``below`` to ``chosen``, whose single
        pieces are ``one`` and whose sums of several are ``more``."""
        if not target:
            yield None if outside & ((2 << empty) - 2) else chosen
            return
        for i in range(min(below, bisect_right(lengths, target)) - 1, -1, -1):
            if not reach[i + 1] >> target & 1:
                return
            n = lengths[i]
            for copies in range(min(counts[n], target // n), 0, -1):
                if not reach[i] >> (target - copies * n) & 1:
                    continue
                single, several = one, more
                for _ in range(copies):
                    several |= (single | several) << n
                    single |= 1 << n
                left = outside if copies < counts[n] else outside & ~(1 << n)
                longer = spread_up(several, empty) | (spread_up(single, empty - 1) << 1 if empty else 0)
                if left & longer:
                    yield None
                else:
                    yield from sets(target - copies * n, i, [*chosen, *[n] * copies], single, several, left, empty)

    outside = sum(1 << n for n in lengths)
    for empty in range(min(waste, room) + 1):
        if reach[-1] >> (room - empty) & 1:
            found = sets(room - empty, len(lengths), [], 0, 0, outside, empty)
            yield from (None if chosen and not empty and len(chosen) == 2 else chosen for chosen in found)


def branches(left: np.ndarray, size: int, waste: int) -> Iterator[Filling | None]:
    """Fillings around the largest piece left that waste at most ``waste``: each
    as often as the counts allow, then each less often."""
    largest = int(np.flatnonzero(left)[-1])
    room = size - largest
    counts = left[: room + 1].tolist()
    if largest <= room:
        counts[largest] -= 1
    counts += [0] * (room + 1 - len(counts))
    for fewer in (False, True):
        for option in completions(counts, room, waste):
            if option is None:
                yield None
                continue
            whole = [largest, *option]
            times = min(int(left[n]) // whole.count(n) for n in set(whole))
            if empty := size - sum(whole):
                times = min(times, waste // empty)
            yield from ((n, whole) for n in (range(times - 1, 0, -1) if fewer else [times]))


def complete_bins(counts: np.ndarray, size: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings for ``counts[n]`` pieces of length ``n``, in as few sequences as
    found within ``steps``.  Depth first, with best fit as the first incumbent."""
    lengths = np.arange(len(counts))
    total = int(counts @ lengths)
    least = -(-total // size)
    incumbent = best_fit(counts, size)
    fewest = sum(times for times, _ in incumbent)
    if fewest == least:
        return incumbent
    path: list[Filling] = []
    open_nodes = [(counts, 0, branches(counts, size, (fewest - 1) * size - total))]  # counts left, sequences used, what to try
    while open_nodes and fewest > least and steps > 0:
        left, used, options = open_nodes[-1]
        del path[len(open_nodes) - 1 :]
        steps -= 1
        filling = next(options, ())
        if filling == ():
            open_nodes.pop()
        if not filling:
            continue
        times, whole = filling
        after = left.copy()
        np.subtract.at(after, whole, times)
        rest, used = int(after @ lengths), used + times
        waste = (fewest - 1 - used) * size - rest
        if waste < 0:  # too much is empty so far
            continue
        path.append(filling)
        if rest:
            open_nodes.append((after, used, branches(after, size, waste)))
        else:
            fewest, incumbent = used, list(path)
    return incumbent


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 in every
    sequence of at most ``size``.  ``length`` must be 1 to ``size``."""
    spark = pieces.sparkSession
    keyed = stored(with_row_key(pieces.drop("sequence_id", "offset"), "_row"), "pieces")
    keyed = keyed.withColumn("_lane", F.pmod(F.xxhash64("_row"), F.lit(LANES)).cast("int"))
    short = keyed.where(F.col("length") < size)
    sizes = short.groupBy("length", "_lane").count().toPandas()  # at most size * LANES rows
    lanes = np.zeros((size, LANES), np.int64)
    lanes[sizes["length"].to_numpy(np.int64), sizes["_lane"].to_numpy(np.int64)] = sizes["count"]
    fillings = complete_bins(lanes.sum(axis=1), size)

    # The pieces of one length, numbered, take the places for that length in this order.
    places, taken, sequence = [], np.zeros(size, np.int64), 0
    for times, lengths in fillings:
        offset = 0
        for n in lengths:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((np.cumsum(lanes, axis=1) - lanes, places))

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, places = shared.value
        span = np.int64(1) << 40
        starts = places[:, 0] * span + places[:, 1]
        for f in frames:
            number = before[f["length"], f["_lane"]] + f["_number"].to_numpy() - 1
            at = places[np.searchsorted(starts, f["length"].to_numpy() * span + number, side="right") - 1]
            yield f.drop(columns=["_lane", "_number"]).assign(sequence_id=2 * (at[:, 2] + number - at[:, 1]), offset=at[:, 3])

    slim = short.select("_row", "length", "_lane").withColumn("_number", F.row_number().over(Window.partitionBy("length", "_lane").orderBy("_row")))
    placed = slim.mapInPandas(place, "_row long, length long, sequence_id long, offset long").drop("length")
    full = keyed.where(F.col("length") >= size).withColumn("sequence_id", 2 * F.col("_row") + 1).withColumn("offset", F.lit(0).cast("long"))
    return short.join(placed, "_row").unionByName(full).drop("_row", "_lane")
