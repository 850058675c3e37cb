"""Token ids in compact files, and back.

Ids are packed into 64-bit words: the top 4 bits select how many ids share the
other 60 and how many bits each has.  A document's ids are coded in blocks of
``BLOCK``; the place of each block's first word is kept, so blocks are decoded
side by side.  Ids of more than 60 bits are kept apart and the word holds their
place.  The files are Parquet with one row per document in ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vinlake.llm.tokens import WordTokenizer
from vinlake.llm.work import as_binary, ranges, text_slices

BLOCK = 256
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # ids in a word, by selector
BITS = 60 // PER_WORD
ESCAPE = 15
PAYLOAD = np.uint64((1 << 60) - 1)


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, ids kept apart, and the number of blocks
    of each document.  ``ids`` (uint64) holds all documents' ids end to end."""
    blocks = -(-counts // BLOCK)
    number = ranges(np.zeros(len(counts), np.int64), blocks)
    length = np.minimum(BLOCK, np.repeat(counts, blocks) - number * BLOCK)
    grid = np.zeros((len(length), BLOCK + PER_WORD[0]), np.uint64)  # zeros fill a block's last word
    row, column = np.repeat(np.arange(len(length)), length), ranges(np.zeros(len(length), np.int64), length)
    wide = ids > PAYLOAD
    apart = ids[wide]
    grid[row, column] = ids
    grid[row[wide], column[wide]] = np.arange(len(apart))
    bits = np.minimum(np.frexp(grid.astype(np.float64))[1], 60).astype(np.int8)  # at most one too many, by rounding
    bits[row[wide], column[wide]] = 61  # fits no selector

    choice = np.full((len(length), BLOCK), ESCAPE, np.int8)
    widest, reach = bits, 1
    for s in reversed(range(len(PER_WORD))):
        while reach < PER_WORD[s]:  # the largest of the next PER_WORD[s] widths
            step = min(reach, PER_WORD[s] - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        choice[widest[:, :BLOCK] <= BITS[s]] = s
    taken = np.append(PER_WORD, [1, 1])
    begins = np.zeros(choice.shape, bool)  # of words
    at, live = np.zeros(len(length), np.int64), np.arange(len(length))
    while len(live):
        begins[live, at[live]] = True
        at[live] += taken[choice[live, at[live]]]
        live = live[at[live] < length[live]]
    block, start = np.nonzero(begins)
    selector = choice[begins]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for j in range(taken[s]):
            shift = np.uint64(j * BITS[s] if s < len(BITS) else 0)
            words[mine] |= grid[block[mine], start[mine] + j] << shift
    return words, np.searchsorted(block, np.arange(len(length))), apart, blocks


def unpack_ids(words: np.ndarray, first: np.ndarray, length: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The ids of blocks that begin at the words ``first`` and hold ``length`` ids."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    taken = np.append(PER_WORD, [1, 1])[selector]
    before = np.cumsum(taken) - taken
    block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
    start = before - before[first][block] if len(words) else before  # place in its block
    begins = np.cumsum(length) - length
    ids = np.zeros(int(length.sum()), np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for j in range(taken[mine[0]]):
            real = mine[start[mine] + j < length[block[mine]]]
            value = words[real] & PAYLOAD
            if s == ESCAPE:
                value = apart[value.astype(np.int64)]
            else:
                value = value >> np.uint64(j * BITS[s]) & np.uint64((1 << int(BITS[s])) - 1)
            ids[begins[block[real]] + start[real] + j] = value
    return ids


def numbers(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every text, with ``end_id`` after them, to ``path`` in
    ascending ``doc_id`` order (nulls first; equal ids by text).  Null texts
    count as empty; ``tokenizer`` is the path of the tokenizer's file."""
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = WordTokenizer(definition), TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            flat, counts = encoder.encode(rows.column("text"))
            flat, counts = np.insert(flat, np.cumsum(counts), end_id).astype(np.uint64), counts + 1
            words, first, _, blocks = pack_ids(flat, counts)  # a tokenizer's ids are short: none is kept apart
            block_ends = np.cumsum(blocks)
            word_ends = np.append(first, len(words))[block_ends]
            word_starts = np.append(0, word_ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), shard, np.int32)),
                    rows.column("doc_id"),
                    pa.array(before + np.cumsum(counts) - counts),
                    pa.array(counts),
                    as_binary(words.astype("<u8"), word_ends - word_starts),
                    as_binary((first - np.repeat(word_starts, blocks)).astype("<u4"), blocks),
                ],
                names=["shard", "doc_id", "shard_start", "n_tokens", "words", "blocks"],
            )
            before += int(counts.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "shard int, doc_id long, shard_start long, n_tokens long, words binary, blocks binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit numbers) of the files at ``path``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            counts = rows.column("n_tokens").to_numpy()
            blocks = -(-counts // BLOCK)
            number = ranges(np.zeros(len(counts), np.int64), blocks)
            length = np.minimum(BLOCK, np.repeat(counts, blocks) - number * BLOCK)
            word_counts = np.fromiter((len(w) // 8 for w in rows.column("words").to_pylist()), np.int64, len(counts))
            first = numbers(rows.column("blocks"), "<u4").astype(np.int64) + np.repeat(np.cumsum(word_counts) - word_counts, blocks)
            ids = unpack_ids(numbers(rows.column("words"), "<u8"), first, length, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), as_binary(ids.astype("<u4"), counts)],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # a row for each written partition
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    start = (F.col("before") + F.col("shard_start")).alias("start")
    placed = files.join(F.broadcast(before), "shard").select("doc_id", start, "n_tokens", "words", "blocks")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
