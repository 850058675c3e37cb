"""Language identification with bit-sliced Bloom filters of byte n-grams.

Every slot of the filter holds one bit per language, so that one lookup returns
all languages an n-gram belongs to.  An n-gram belongs to the languages that
use it more than the average language does.  A text's n-grams are counted per
language, the filter's wrong hits are taken off, and the language with the
largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.work import flat_bytes, text_slices

GRAM = 4
SLOT_BITS = 20
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd multipliers, one for each hash
TRAINING_ROWS = 20_000
UNDETERMINED = "und"


class LanguageFilter(NamedTuple):
    """``slots[s]`` has bit ``i`` set if an n-gram of ``languages[i]`` falls there;
    a slot has a 64-bit word for every 64 languages."""

    languages: list[str]
    slots: np.ndarray
    wrong: np.ndarray  # by language, the share of foreign n-grams it accepts


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, and where each text's begin (with
    the end of the last).  Texts are lower-cased (A-Z) and padded with spaces,
    so every text has one at least."""
    padded = pc.binary_join_element_wise("", pc.ascii_lower(texts), "   ", " ")
    data, starts = flat_bytes(padded)
    wide = data.astype(np.uint32)
    found = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    return found, np.append(starts[:-1], max(0, starts[-1] - GRAM + 1))


def slot(found: np.ndarray, multiplier: int) -> np.ndarray:
    return (found * np.uint32(multiplier)) >> np.uint32(32 - SLOT_BITS)


def has_language(masks: np.ndarray, i: int) -> np.ndarray:
    return masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", rows: int = TRAINING_ROWS) -> LanguageFilter:
    """Learn from about ``rows`` different labelled texts, equally many of each
    language (all that it has, if fewer), taken by a hash of the text.  Rows
    without label are left out."""
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    totals = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(totals)
    words = -(-len(languages) // 64)
    below = {name: int(min(1.0, rows / len(languages) / n) * (1 << 30)) for name, n in totals.items()}
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in below.items() for x in pair)), F.col("lang")) if below else F.lit(0)
    sample = labelled.where(F.pmod("hash", F.lit(1 << 30)) < limit).dropDuplicates(["lang", "hash"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches, limit=2 << 20):
            found, starts = grams(piece.column("text"))
            code = pc.index_in(piece.column("lang"), pa.array(languages)).to_numpy().astype(np.uint64)
            keys, n = np.unique(np.repeat(code, np.diff(starts)) << np.uint64(32) | found, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys >> np.uint64(32)).astype(np.int32)), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                names=["code", "gram", "n"],
            )

    counts = sample.mapInArrow(count, "code int, gram long, n long").groupBy("code", "gram").agg(F.sum("n").alias("n"))
    sizes = F.broadcast(counts.groupBy("code").agg(F.sum("n").alias("all")))  # a row for each language
    uses = counts.where("n > 1").join(sizes, "code").groupBy("gram").agg(F.collect_list(F.struct("code", (F.col("n") / F.col("all")).alias("rate"))).alias("uses"))
    members = uses.selectExpr(
        "gram",
        f"aggregate(uses, 0D, (s, u) -> s + u.rate) / {max(1, len(languages))} as mean",
        "uses",
    ).selectExpr("gram", "inline(transform(filter(uses, u -> u.rate >= mean), u -> struct(shiftright(u.code, 6) as word, shiftleft(1L, u.code % 64) as mask)))")

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            gram = f["gram"].to_numpy().astype(np.uint32)
            placed = {"slot": np.concatenate([slot(gram, m) for m in HASHES]).astype(np.int64)}
            yield pd.DataFrame(placed | {c: np.tile(f[c], len(HASHES)) for c in ("word", "mask")})

    filled = members.mapInPandas(place, "slot long, word int, mask long").groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toPandas()
    slots = np.zeros((1 << SLOT_BITS, words), np.uint64)  # so many rows at most have come to the driver
    slots[filled["slot"].to_numpy(np.int64), filled["word"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).astype(np.uint64)
    full = np.array([np.mean(has_language(slots, i)) for i in range(len(languages))])
    return LanguageFilter(languages, slots, full ** len(HASHES))


def shares(model: LanguageFilter, texts: pa.Array) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that belong
    to the language, without the filter's wrong hits."""
    found, starts = grams(texts)
    masks = model.slots[slot(found, HASHES[0])]
    for m in HASHES[1:]:
        masks &= model.slots[slot(found, m)]
    hits = np.empty((len(texts), len(model.languages)))
    for i in range(len(model.languages)):
        before = np.append(0, np.cumsum(has_language(masks, i).astype(np.uint8), dtype=np.int64))
        hits[:, i] = np.diff(before[starts])
    raw = hits / np.diff(starts)[:, None]
    return np.clip((raw - model.wrong) / np.maximum(1 - model.wrong, 1e-9), 0, 1)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replacing such columns).

    ``lang_pred`` is a learned language, or ``und`` for null, for text without
    any letter, where nothing was learned and where less than ``least`` of the
    text's n-grams belong to the winner; ``score`` is the winner's part of all
    languages' shares, 0 to 1.  Of equal languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # of fixed size
    out = docs.drop("lang_pred", "score").withColumn("_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    others = [c for c in out.columns if c not in (text, "_letter")]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilter(*shared.value)
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            original = batch.column(batch.schema.get_field_index(text))
            best, score = [], []
            for piece in text_slices([batch], text, limit=2 << 20):
                known = piece.column(piece.schema.get_field_index("_letter")).to_numpy(zero_copy_only=False)
                if not model.languages:
                    best.append(np.zeros(len(known), int)), score.append(np.zeros(len(known)))
                    continue
                share = shares(model, piece.column(piece.schema.get_field_index(text)))
                top = share.argmax(axis=1)
                known = known & (share.max(axis=1) >= least)
                part = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9)
                best.append(np.where(known, top, len(model.languages)))
                score.append(np.where(known, part, 0.0))
            if best:
                arrays = [original if c == text else batch.column(batch.schema.get_field_index(c)) for c in (*others, text)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
                    names=[*others, text, "lang_pred", "score"],
                )

    schema = out.select(*others, text, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return out.mapInArrow(predict, schema)
