"""Near-duplicates by weighted minimum hashes of word shingles.

A text is the multiset of its runs of five words.  Every shingle starts Poisson
processes over its weight, in pieces [0, 1), [1, 2), [2, 4), [4, 8) and so on;
each point falls on a slot of the signature and on a unit of weight, and counts
if the shingle has that weight.  A slot keeps its earliest point.  Two texts
agree in a slot with a probability equal to their weighted Jaccard similarity.
Points are drawn only up to the time at which all slots have one.

Texts that agree in a whole band of slots are compared: first by signature, then
by their true multisets.  Texts with equal multisets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.components import components
from vinlake.llm.work import as_binary, flat_bytes, intermediate_files, map_texts, numbered, ranges, stored, text_slices, with_row_key

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 20, 5  # at a similarity of 0.8, one pair in 2,800 agrees in no band
SLOTS = BANDS * BAND_SLOTS
CLEARLY_LESS = 0.16  # four standard errors of a similarity of 0.8 seen through the signature
ROUNDS = ((0, 2), (2, 8), (8, BANDS))
BLOCK = 4000
TEXT_BITS = 14  # of a shingle's sort key, for the number of its text in a slice
WORD = 64
U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a fixed one-to-one scrambling)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes; the few words over ``WORD`` bytes are
    hashed one by one."""
    data, starts = flat_bytes(words)
    out, length = np.full(len(words), U(0xCBF29CE484222325)), np.diff(starts)
    for i in range(min(WORD, int(length.max(initial=0)))):
        on = length > i
        out[on] = (out[on] ^ data[starts[:-1][on] + i]) * U(0x100000001B3)
    for i in np.flatnonzero(length > WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i + 1]].tobytes())
    return mix(out)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash (50 bits) and count of every distinct shingle, in this
    order, for up to ``2**TEXT_BITS`` texts.  Words are cut at ASCII white space and A-Z lower-cased.  A text of
    one to four words is one shingle; a text without words has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
    starts = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[before]
    words = words.filter(real).dictionary_encode()
    hashes = np.append(word_hashes(words.dictionary)[words.indices.to_numpy()], np.zeros(SHINGLE, np.uint64))
    n = np.diff(starts)
    shingles = np.where(n > 0, np.maximum(1, n - SHINGLE + 1), 0)
    text = np.repeat(np.arange(len(n)), shingles)
    at, end = ranges(starts[:-1], shingles), starts[1:][text]
    total = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        total = total * U(0x9E3779B97F4A7C15) + np.where(at + i < end, hashes[at + i], U(0))
    keys = np.sort(text.astype(np.uint64) << U(64 - TEXT_BITS) | mix(total) >> U(TEXT_BITS))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return (keys[first] >> U(64 - TEXT_BITS)).astype(np.int64), keys[first] & U((1 << 64 - TEXT_BITS) - 1), np.diff(np.append(first, len(keys)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The earliest point of every slot, for ``texts`` texts; infinite for texts
    without shingles."""
    found = np.full(texts * SLOTS, np.inf)
    weight = np.bincount(text, weights=count, minlength=texts)
    until = SLOTS * (np.log(SLOTS) + 4) / np.maximum(weight, 1)
    todo = weight > 0
    while todo.any():
        rows = np.flatnonzero(todo[text])
        low, width, level = 0, 1, 0
        while len(rows):
            live, time, step = rows, np.zeros(len(rows)), 0
            seed = mix(shingle[rows] * U(64) + U(level))
            while len(live):
                step += 1
                drawn = mix(seed + U(step * 0x9E3779B97F4A7C15 % 2**64))
                time = time - np.log(((drawn >> U(11)) + U(1)).astype(np.float64) * 2.0**-53) / width
                on = time < until[text[live]]
                live, time, seed, drawn = live[on], time[on], seed[on], mix(drawn[on])
                unit = low + ((drawn >> U(32)) * U(width) >> U(32)).astype(np.int64)
                counts = unit < count[live]
                slot = ((drawn & U(0xFFFFFFFF)) * U(SLOTS) >> U(32)).astype(np.int64)
                np.minimum.at(found, text[live[counts]] * SLOTS + slot[counts], time[counts])
            low, width, level = low + width, max(1, low + width), level + 1
            rows = rows[count[rows] > low]
        todo &= np.isinf(found.reshape(texts, SLOTS)).any(axis=1)
        until[todo] *= 2
    return found.reshape(texts, SLOTS)


def sketch(docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """``id`` (a number for each row), ``row_key``, ``doc_id``, ``content`` (a hash of the multiset), ``bands``,
    ``slots`` (16 bits of each) and ``elements`` (sorted 32-bit hashes of
    shingle and occurrence, so that multisets compare as sets)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20, rows=1 << TEXT_BITS):
            text, shingle, count = shingle_counts(rows.column("text"))
            bits = mix(signatures(text, shingle, count, len(rows)).view(np.uint64))
            bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_SLOTS):
                bands = mix(bands * U(0x9E3779B97F4A7C15) + bits[:, i::BAND_SLOTS])
            occurrence = ranges(np.zeros(len(count), np.int64), count).astype(np.uint64)
            owner = np.repeat(text, count)
            elements = np.sort(owner.astype(np.uint64) << U(32) | mix(np.repeat(shingle, count) * U(0x9E3779B97F4A7C15) + occurrence) >> U(32))
            size = np.bincount(owner, minlength=len(rows))
            sums = np.append(U(0), np.cumsum(mix(elements & U(0xFFFFFFFF)), dtype=np.uint64))
            ends = np.append(0, np.cumsum(size))
            content = mix(sums[ends[1:]] - sums[ends[:-1]] + size.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    rows.column("row_key"),
                    rows.column("doc_id"),
                    pa.array(content.view(np.int64), mask=size == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
                    as_binary((bits >> U(48)).astype("<u2").ravel(), np.full(len(rows), SLOTS)),
                    as_binary(elements.astype("<u4"), size),
                ],
                names=["id", "row_key", "doc_id", "content", "bands", "slots", "elements"],
            )

    rows = with_row_key(numbered(docs, row_key), "id")
    key = rows.schema["row_key"].dataType.simpleString()
    return map_texts(rows, run, f"id long, row_key {key}, doc_id long, content long, bands array<long>, slots binary, elements binary")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted element arrays."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


def links_within(group: pd.DataFrame, least: float = SIMILARITY) -> pd.DataFrame:
    """Links that join all similar texts of a group which are not joined yet
    (``component``), one for each joining."""
    slots = np.stack([np.frombuffer(s, "<u2") for s in group["slots"]])
    elements = [np.frombuffer(e, "<u4") for e in group["elements"]]
    ids, known = group["id"].to_numpy(), pd.factorize(group["component"])[0]
    side, out = group["side"].to_numpy(), []
    for i in range(len(ids)):
        if (known == known[i]).all():
            break
        likely = (slots[i + 1 :] == slots[i]).mean(axis=1) >= least - CLEARLY_LESS
        for j in np.flatnonzero(likely & (known[i + 1 :] != known[i])) + i + 1:
            if known[j] != known[i] and (side[i] != side[j] or side[i] == 0) and similarity(elements[i], elements[j]) >= least:
                out.append((ids[i], ids[j]))
                known[known == known[j]] = known[i]
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, row_key: str | None = None) -> DataFrame:
    """``row_key``, ``doc_id``, ``class_id`` and ``kept`` for every document.

    Documents of one class are linked by texts with a similarity of ``least``
    or more; ``class_id`` is the smallest ``doc_id`` of the class, and the
    document that has it stays (one of them, if rows repeat).  Texts without
    words, null ones too, are similar to none.  ``docs`` needs ``doc_id`` and
    ``text``; ``row_key`` may name a column that numbers its rows.
    """
    with intermediate_files(docs.sparkSession):
        return stored(classes_of(stored(sketch(docs, row_key), "sketches"), least), "near-classes", keep=True)


def classes_of(sketched: DataFrame, least: float) -> DataFrame:
    """The same for the rows of ``sketch``.  What is counted for a band or a
    class is stored before the join on it, as Spark splits a hot key only where
    neither side is being aggregated."""
    texts = sketched.where("content is not null").groupBy("content").agg(F.min("id").alias("id"))
    texts = stored(texts, "distinct-texts")
    # Most texts share no band with another, and their elements need not move.
    banded = sketched.join(texts.select("id"), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared-bands")
    candidates = stored(banded.join(shared, "band", "left_semi").select("id").distinct(), "candidates")
    single = stored(sketched.join(candidates, "id", "left_semi").select("id", "bands", "slots", "elements"), "candidate-texts")
    labels = candidates.withColumn("component", F.col("id"))
    for first, end in ROUNDS:
        keys = single.select("id", F.explode(F.slice("bands", first + 1, end - first)).alias("band")).join(labels, "id")
        open_bands = keys.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
        # Of a large band every two blocks meet, so no group exceeds two blocks.
        blocks = stored(open_bands.select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "open-bands")
        members = (
            keys.join(blocks, "band")
            .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("id", "component", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))
        )
        rows = members.join(single.select("id", "slots", "elements"), "id")
        found = stored(rows.groupBy("band", "i", "j").applyInPandas(lambda g: links_within(g, least), "a long, b long"), "near-links")
        ties = found.join(labels.select(F.col("id").alias("a"), F.col("component").alias("ca")), "a").join(
            labels.select(F.col("id").alias("b"), F.col("component").alias("cb")), "b"
        )
        joined = components(ties.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        labels = stored(
            labels.join(joined.withColumnRenamed("component", "joined"), F.col("component") == F.col("node"), "left").select(
                "id", F.coalesce("joined", "component").alias("component")
            ),
            "near-labels",
        )
    classes = texts.join(labels, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    members = sketched.select("id", "row_key", "doc_id", "content").join(classes, "content", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "id")), "near-members")
    kept = stored(members.groupBy("component").agg(F.min(F.struct("doc_id", "id")).alias("best")), "kept-texts")
    return members.join(kept, "component").select(
        "row_key", "doc_id", F.col("best.doc_id").alias("class_id"), (F.col("id") == F.col("best.id")).alias("kept")
    )
