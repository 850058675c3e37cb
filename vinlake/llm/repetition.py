"""Quality rules for texts that repeat themselves.

The suffixes of each text are sorted, word by word, by doubling ranks.  The
longest common prefixes of neighbours in this order delimit intervals of
suffixes that share a string, and the innermost interval around a suffix gives
the longest string that starts there and elsewhere in the text.  The spans of
these maximal repeats are united; a text may not be covered too far, nor hold a
single repeat that is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vinlake.llm.suffix_dedup import sorted_places
from vinlake.llm.work import flat_bytes, ranges, text_slices

LEAST_WORDS = 50
REPEATED_SHARE = 0.5  # of the words, those in repeated windows
WINDOW = 3
SPELLED_OUT = 64  # longer words, such as text without spaces, are taken byte by byte
LEAST_REPEAT = 50  # bytes in words; shorter repeats are normal in prose
COVERED_SHARE = 0.3
LONGEST_SHARE = 0.2
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
BYTES = np.arange(256)
IS_SYMBOL = np.isin(BYTES, list(SYMBOLS))
STARTS_WORD_CHARACTER = ~np.isin(BYTES, list(WHITE_SPACE)) & (BYTES & 0xC0 != 0x80)
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeated_share double, longest_share double, base_failed boolean, kept boolean"


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each part; parts begin at ``starts`` (with the last one's end)."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[starts])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's begin (with the end of the last)."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.not_equal(words, "")
    before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
    return words.filter(real), np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[before]


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    lines = lists.flatten()
    real = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    line = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = np.sort((text << 32 | line)[real])
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(again >> 32, minlength=len(texts))


def covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    depth = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def in_repeated_windows(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a window that its text holds more than once."""
    n = max(0, len(word) - WINDOW + 1)
    key = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word[i : n + i].astype(np.uint64)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    whole = np.flatnonzero(text[:n] == text[len(text) - n :])
    order = np.argsort(key[whole], kind="stable")
    ordered = key[whole][order]
    same, shared = ordered[1:] == ordered[:-1], np.zeros(len(ordered), bool)
    shared[1:] |= same
    shared[:-1] |= same
    first = whole[order[shared]]
    return covered(first, first + WINDOW, len(word))


def repeat_lengths(symbol: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest string that starts there and
    elsewhere in the same text."""
    n = len(symbol)
    # ranks[j] orders the suffixes by their first 2**j symbols; equal ones share the first one's place.
    order, key = sorted_places(text.astype(np.uint64) << np.uint64(32) | symbol.astype(np.uint64), 64)
    rank = np.full(n + 1, -1, np.int64)
    head = np.append(True, key[1:] != key[:-1])
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    ranks, step, last = [rank], 1, np.append(text[1:] != text[:-1], True)
    ends = np.repeat(np.flatnonzero(last) + 1, np.diff(np.append(-1, np.flatnonzero(last))))
    open_ = np.sort(order[~(head & np.append(head[1:], True))])
    while len(open_):
        after = np.where(open_ + step < ends[open_], rank[np.minimum(open_ + step, n)] + 1, 0)
        bits = n.bit_length() + 1
        order, key = sorted_places(rank[open_].astype(np.uint64) << np.uint64(bits) | after.astype(np.uint64), 2 * bits)
        order, old = open_[order], key >> np.uint64(bits)
        at = np.arange(len(order))
        head = np.append(True, key[1:] != key[:-1])
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
        rank = rank.copy()
        rank[order] = old.astype(np.int64) + np.maximum.accumulate(np.where(head, at, 0)) - group
        ranks.append(rank)
        open_, step = np.sort(order[~(head & np.append(head[1:], True))]), step * 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    pairs = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    upper, lower = order[pairs], order[pairs + 1]
    a, b = upper.copy(), lower.copy()
    for j in reversed(range(len(ranks))):
        same = ranks[j][a] == ranks[j][b]
        a[same], b[same] = a[same] + (1 << j), b[same] + (1 << j)
    longest = np.zeros(n, np.int64)
    longest[upper] = a - upper
    longest[lower] = np.maximum(longest[lower], a - upper)
    return longest


def repeats(words: pa.Array, word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of its words' bytes in repeats, and that of its
    longest repeat."""
    data, begin = flat_bytes(words)
    length = np.diff(begin)
    parts = np.where(length > SPELLED_OUT, length, 1)
    owner = np.repeat(np.arange(len(word)), parts)
    spelled = (length > SPELLED_OUT)[owner]
    symbol = word[owner] + 256
    symbol[spelled] = data[ranges(begin[:-1], parts)[spelled]]
    size = np.where(spelled, 1, length[owner])
    starts = np.append(0, np.cumsum(parts))[starts]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bytes_before = np.append(0, np.cumsum(size))
    end = np.arange(len(symbol)) + repeat_lengths(symbol, text)
    span = bytes_before[end] - bytes_before[:-1]
    first = np.flatnonzero(span >= LEAST_REPEAT)
    longest = np.zeros(len(starts) - 1, np.int64)
    np.maximum.at(longest, text[first], span[first])
    total = np.maximum(1, sums(size, starts))
    return sums(np.where(covered(first, end[first], len(symbol)), size, 0), starts) / total, longest / total


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for texts without nulls."""
    data, begin = flat_bytes(texts)
    words, starts = split_words(texts)
    n_words = np.diff(starts)
    if len(words):
        word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        text = np.repeat(np.arange(len(n_words)), n_words)
        n_repeated = sums(in_repeated_windows(word, text), starts)
        share, longest = repeats(words, word, starts)
    else:
        n_repeated, share, longest = n_words, n_words / 1.0, n_words / 1.0
    failed = (n_words < LEAST_WORDS) | (n_repeated > REPEATED_SHARE * n_words)
    kept = ~failed & (share <= COVERED_SHARE) & (longest <= LONGEST_SHARE)
    characters, symbols = sums(STARTS_WORD_CHARACTER[data], begin), sums(IS_SYMBOL[data], begin)
    return [n_words, characters, symbols, repeated_lines(texts), n_repeated, share, longest, failed, kept]


def judge_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``MEASURES`` for every document.

    ``repeated_share`` and ``longest_share`` are parts of the text's words in
    bytes.  ``base_failed`` marks texts of under 50 words and those with most
    words in repeated windows of three; ``kept`` is false for these and for
    texts over one of the two limits.  Null texts count as empty and fail;
    repeated rows are judged one by one.
    """
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            columns = measure(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {MEASURES}")
