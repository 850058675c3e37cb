"""Document probabilities from a subword lattice.

The pieces of an existing subword vocabulary get unigram probabilities from the
training texts.  A word may be split into pieces in many ways; a forward
recursion in log space adds up the probabilities of all of them.  A word that
the training texts hold may also be taken whole: one more way through the
lattice, weighted by its count.  The share of words seen once tells how often
the next word is a new one.  A document's probability is the product over its
words and its end.  Beside it stands a plain word model with additive smoothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.llm.work import flat_bytes, intermediate_files, numbered, stored, text_slices

END = ""  # stands for the end of a document among the words
SMOOTHING = 0.1
FREQUENT = 2 << 20  # words with more than one in so many tokens are sent to all tasks; there can't be more of them
WORD_START = "▁"
LONG_WORD = 64  # bytes
BASE = np.uint64(0x100000001B3)


class WordCounts(NamedTuple):
    counts: DataFrame  # word, n
    tokens: int
    distinct: int
    new: float  # how likely the next word is one that was not seen

    @property
    def divisor(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words (A-Z lower-cased, cut at ASCII white space) as a
    dictionary array of all words, and the number of words of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
    return words.filter(real).dictionary_encode(), np.diff(ends[before])


def count_words(docs: DataFrame, text: str = "text") -> WordCounts:
    """Counts of all words of all texts, and of the texts' ends (as ``END``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words, _ = words_of(rows.column("text"))
            n = np.append(np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)), len(rows))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.dictionary, pa.array([END])]), pa.array(n)], names=["word", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    counts = stored(parts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).first()
    tokens = total["tokens"] or 0
    return WordCounts(counts, tokens, total["distinct"], (total["once"] + 1) / (tokens + 2))


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Every piece as the bytes it stands for, a word's start as a space; empty
    for control pieces."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out.append(bytes([int(piece[1:-1], 16)]))
        else:
            out.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(WORD_START, " ").encode())
    return out


def piece_scores(counts: WordCounts, vocabulary: bytes) -> tuple[dict[bytes, float], float]:
    """Log probabilities of the pieces and of a word's end, from the vocabulary's
    own splits of the training words.  Each distinct word counts once, as new
    words are like rare ones, and each piece ``SMOOTHING`` more."""

    def split(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        for f in frames:
            ids = model.encode(f["word"].tolist(), num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for w in ids for i in w), np.int64, int(lengths.sum()))
            n = np.bincount(flat, minlength=model.get_piece_size())
            yield pd.DataFrame({"piece": np.flatnonzero(n), "n": n[n > 0]})

    words = counts.counts.where(F.col("word") != END)
    found = words.mapInPandas(split, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()  # as many rows as pieces
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    n = np.full(model.get_piece_size(), SMOOTHING)
    n[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    ends = counts.distinct + SMOOTHING
    scores: dict[bytes, float] = {}
    total = n.sum() + ends
    for piece, k in zip(piece_bytes(model), n, strict=True):
        if piece:
            scores[piece] = scores.get(piece, 0.0) + k / total
    return {p: float(np.log(s)) for p, s in scores.items()}, float(np.log(ends / total))


class Lattice:
    """Adds up the probabilities of all ways to split words into pieces."""

    def __init__(self, scores: dict[bytes, float]):
        self.longest = max(map(len, scores))
        keys = np.array([self.key(p) for p in scores], np.uint64)
        values = np.array(list(scores.values()))
        self.tables = []  # each key lies in the first table where its slot was free
        while len(keys):
            slots = self.slot(keys, len(self.tables))
            _, first = np.unique(slots, return_index=True)
            table = np.zeros(1 << 18, np.uint64), np.zeros(1 << 18)
            table[0][slots[first]], table[1][slots[first]] = keys[first], values[first]
            self.tables.append(table)
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def key(piece: bytes) -> int:
        h = 1
        for b in piece:
            h = (h * int(BASE) + b + 1) % (1 << 64)
        return h

    @staticmethod
    def slot(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * table * 0x3C6EF372)) >> np.uint64(46)

    def pieces(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, size and log probability of every piece in ``data``, of which
        ``left`` tells how many bytes of the same word follow each place."""
        letters = data.astype(np.uint64) + np.uint64(1)
        at, key, found = np.arange(len(data)), np.ones(len(data), np.uint64), []
        for size in range(1, self.longest + 1):
            inside = left[at] >= size
            at, key = at[inside], key[inside]
            if not len(at):
                break
            key = key * BASE + letters[at + size - 1]
            for t, (keys, values) in enumerate(self.tables):
                slots = self.slot(key, t)
                hit = np.flatnonzero(keys[slots] == key)
                found.append((at[hit] + size, np.full(len(hit), size), values[slots[hit]]))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def words(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word, its start included."""
        rows = pa.RecordBatch.from_arrays([words], names=["text"])
        return np.concatenate([np.zeros(0), *(self.forward(part.column("text")) for part in text_slices([rows], limit=1 << 20))])

    def forward(self, words: pa.Array) -> np.ndarray:
        data, starts = flat_bytes(pc.binary_join_element_wise(" ", words, ""))
        lengths = np.diff(starts)
        word = np.repeat(np.arange(len(words)), lengths)
        end, size, value = self.pieces(data, starts[1:][word] - np.arange(len(data)))
        word = word[end - size]
        after = end - starts[word]  # place in the word
        # Every word has a sum for each place, the one before its first byte included.
        total = np.full(len(data) + len(words), -np.inf)
        total[starts[:-1] + np.arange(len(words))] = 0
        place, long = end + word, lengths[word] > LONG_WORD
        # Words advance together, place by place; within one, long pieces come first.
        order = np.flatnonzero(~long)
        step = after[order] * (self.longest + 1) + self.longest - size[order]
        order = order[np.argsort(step, kind="stable")]
        step = np.sort(step)
        for rows in np.split(order, np.flatnonzero(np.diff(step)) + 1) if len(order) else []:
            to = place[rows]
            total[to] = np.logaddexp(total[to], total[to - size[rows]] + value[rows])
        # The few long words would need a step for each of their places.
        order = np.flatnonzero(long)
        order = order[np.lexsort((-size[order], place[order]))]
        self.add_in_order(total, place[order], size[order], value[order])
        return total[starts[1:] + np.arange(len(words))]

    @staticmethod
    def add_in_order(total: np.ndarray, place: np.ndarray, size: np.ndarray, value: np.ndarray) -> None:
        if not len(place):
            return
        first = int((place - size).min())
        sums = total[first : place[-1] + 1].tolist()
        for to, n, v in zip((place - first).tolist(), size.tolist(), value.tolist(), strict=True):
            more, so_far = sums[to - n] + v, sums[to]
            high, low = (more, so_far) if more > so_far else (so_far, more)
            sums[to] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
        total[first : place[-1] + 1] = sums


def score_documents(docs: DataFrame, counts: WordCounts, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score`` (log10 probabilities) of every document.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty, which is a
    document of its end alone.  ``vocabulary_file`` is the path of a
    sentencepiece model.
    """
    vocabulary = Path(vocabulary_file).read_bytes()
    scores, end_score = piece_scores(counts, vocabulary)
    frequent = counts.counts.where((F.col("n") * FREQUENT >= counts.tokens) | (F.col("word") == END)).toPandas()
    new, tokens, divisor = counts.new, max(1, counts.tokens), counts.divisor
    shared = docs.sparkSession.sparkContext.broadcast((scores, frequent["word"].tolist(), frequent["n"].to_numpy(np.float64)))
    keyed = numbered(docs)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, words, n = shared.value
        lattice, common, n = Lattice(scores), pa.array(words, pa.string()), np.append(n, 0)
        base = np.log10((n + SMOOTHING) / divisor)
        at_end = words.index(END) if END in words else len(words)
        for rows in text_slices(batches):
            found, lengths = words_of(rows.column("text"))
            place = pc.fill_null(pc.index_in(found.dictionary, value_set=common), len(words)).to_numpy()
            codes = found.indices.to_numpy()
            ends = np.append(0, np.cumsum(lengths))
            add = lambda x: np.diff(np.append(0, np.cumsum(x[codes]))[ends])
            rare = place == len(words)
            split = lattice.words(found.dictionary) + end_score
            whole = np.log10((1 - new) * n[place] / tokens + new * np.exp(np.maximum(split, -700)))
            rare_words = pa.StructArray.from_arrays(
                [found.filter(pa.array(rare[codes])).dictionary_decode(), pa.array(split[codes][rare[codes]])], names=["word", "split"]
            )
            rare_ends = np.append(0, np.cumsum(rare[codes]))[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row_key"),
                    rows.column("doc_id"),
                    pa.array(lengths + 1),
                    pa.array(add((~rare).astype(np.int64)) + int(n[at_end] > 0)),
                    pa.array(add(np.where(rare, 0.0, base[place])) + base[at_end]),
                    pa.array(add(np.where(rare, 0.0, whole)) + np.log10((1 - new) * max(n[at_end], SMOOTHING) / tokens)),
                    pa.ListArray.from_arrays(pa.array(rare_ends), rare_words),
                ],
                names=["row_key", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = "row_key long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: string, split: double>>"
    with intermediate_files(docs.sparkSession):
        scored = stored(keyed.mapInArrow(score, schema), "scores")
        return stored(with_rare_words(scored, counts), "document-scores", keep=True)


def with_rare_words(scored: DataFrame, counts: WordCounts) -> DataFrame:
    """Add the words that were not sent to every task to the documents' sums."""
    new, tokens, divisor = counts.new, max(1, counts.tokens), counts.divisor
    term = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / divisor)
    known = F.log10((1 - new) * F.col("n") / tokens + new * F.exp("split"))
    rest = (
        scored.select("row_key", F.explode("rare").alias("rare"))
        .select("row_key", "rare.word", "rare.split")
        .join(counts.counts, "word", "left")
        .groupBy("row_key")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(term).alias("more_base"),
            F.sum(F.coalesce(known, math.log10(new) + F.col("split") / math.log(10))).alias("more_score"),
        )
    )
    return scored.drop("rare").join(rest, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
