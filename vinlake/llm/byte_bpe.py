"""Byte-level BPE by recursive SQL inside each partition.

The split pattern never lets a token begin inside ` word`, so texts are cut
before such words and every distinct part is encoded once.  DuckDB holds the
merge table and one row per token position; each step of a recursive query
joins neighbours with the merge table and contracts, in every word, the pairs of
minimum rank from left to right, until no pair is left.  (A merge never creates
a pair of lower rank, so equal pairs may be contracted in one step.)  In long
words a pair needs the minimum rank only as far as a token can reach: what lies
beyond cannot change it first.  Decoding
joins ids with the vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from vinlake.llm.tokens import repeated
from vinlake.llm.work import as_binary, flat_bytes, text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE = 50_000
TOKENS_AT_ONCE = 500_000
LONG_WORD = 400  # bytes
STEPS_AT_ONCE = 16  # with long words; a query holds the tokens of all its steps
WORDS_KEPT = 400_000  # encoded words that a worker remembers
SETTINGS = {
    "threads": 1,
    "memory_limit": "250MB",
    "preserve_insertion_order": "true",
    # Joins run as written, so rows stay in the order of their positions.
    "disabled_optimizers": "join_order,build_side_probe_side",
}

# ``best`` is the rank that a token's pair must have to be contracted.  In long
# words, the row before a run of such pairs may be an equal pair that is not to be
# contracted yet; the run then waits for it.
WORDS = {"best": "best", "tied": "false", "waits": "false", "steps": 1 << 30}
LONG_WORDS = {
    "best": "coalesce(min(rank) OVER (ROWS BETWEEN {0} PRECEDING AND {0} FOLLOWING), -1)",
    "tied": "rank IS NOT DISTINCT FROM lead(rank) OVER ()",
    "waits": "max(CASE WHEN rank IS DISTINCT FROM best THEN 2 * i + tied::INT ELSE 0 END) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) % 2 = 1",
    "steps": STEPS_AT_ONCE,
}
ENCODE = """
WITH RECURSIVE steps(word, pos, step, id) AS (
    SELECT word, pos, 0, id FROM symbols
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT word, pos, step, id, rank
        FROM (SELECT *, CASE WHEN lead(word) OVER () = word THEN lead(id) OVER () END AS next FROM steps)
        LEFT JOIN merges ON first = id AND second = next
    ), least AS (
        SELECT word, min(rank) AS best FROM pairs WHERE rank IS NOT NULL GROUP BY word
    ), numbered AS (
        SELECT pairs.*, {best} AS best, {tied} AS tied, row_number() OVER () AS i FROM pairs JOIN least USING (word)
    ), chosen AS (  -- of a run of equal pairs, every other one
        SELECT *, rank = best AND (i - max(CASE WHEN rank IS DISTINCT FROM best THEN i ELSE 0 END)
            OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) % 2 = 1 AND NOT {waits} AS merged
        FROM numbered
    )
    SELECT word, pos, step + 1, CASE WHEN merged THEN rank ELSE id END
    FROM (SELECT *, lag(merged, 1, false) OVER () AS gone FROM chosen)
    WHERE NOT gone AND step < {steps})
)
SELECT word, pos, id, step FROM steps QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word, pos
"""

DECODE = """
SELECT string_agg(letters, '' ORDER BY pos) AS letters
FROM tokens JOIN vocabulary USING (id) GROUP BY pos // 4096 ORDER BY pos // 4096
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 and number in each line)."""
    lines = Path(path).read_bytes().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def merge_rows(ranks: dict[bytes, int]) -> np.ndarray:
    """(first, second, rank): every pair of tokens that make up a token."""
    return np.array(
        [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ],
        np.int32,
    ).reshape(-1, 3)


class ByteBpe:
    """Encoder and decoder for batches of texts; ``merges`` as from
    ``merge_rows``.  What does not fit in memory goes to ``folder``."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray, folder: str):
        self.split = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.starts_word = np.zeros(max(ranks.values()) + 1, bool)
        self.starts_word[[r for t, r in ranks.items() if t[0] == 0x20]] = True
        self.lengths = np.zeros(len(self.starts_word), np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.forget()
        self.encode_words = ENCODE.format(**WORDS)
        self.encode_long_words = ENCODE.format(**LONG_WORDS | {"best": LONG_WORDS["best"].format(self.lengths.max())})
        self.db = duckdb.connect(config=SETTINGS | {"temp_directory": folder})
        given = {
            "merges": pa.table({"first": merges[:, 0], "second": merges[:, 1], "rank": merges[:, 2]}),
            "vocabulary": pa.table({"id": pa.array(list(ranks.values()), pa.int32()), "letters": [t.decode("latin-1") for t in ranks]}),
        }
        for name, rows in given.items():
            self.db.register("given", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")

    def forget(self) -> None:
        self.known = (pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int64))

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of known words end to end, how many each has, and which of them
        the given words are."""
        if len(self.known[0]) > WORDS_KEPT:
            self.forget()
        known, ids, counts = self.known
        new = words.filter(pc.invert(pc.is_in(words, value_set=known)))
        long = pc.greater(pc.binary_length(new), LONG_WORD)
        short, long = new.filter(pc.invert(long)), new.filter(long)
        parts = [short.slice(start, WORDS_AT_ONCE) for start in range(0, len(short), WORDS_AT_ONCE)]
        parts += [long.slice(i, 1) for i in range(len(long))]
        found = [self.new_words(part, i >= len(parts) - len(long)) for i, part in enumerate(parts)]
        ids, counts = (np.concatenate([old, *more]) for old, more in zip((ids, counts), zip(*found, strict=True) if found else ((), ()), strict=True))
        self.known = (pa.concat_arrays([known, short, long]), ids, counts)
        return *self.known[1:], pc.index_in(words, value_set=self.known[0]).to_numpy()

    def new_words(self, words: pa.Array, long: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` end to end, and how many each has."""
        data, begins = flat_bytes(words)
        n = np.diff(begins)
        number = np.repeat(np.arange(len(n), dtype=np.int32), n)
        place = (np.arange(len(data)) - begins[:-1][number]).astype(np.int32)
        found = {"word": number, "pos": place, "id": self.byte_ids[data]}
        while True:
            self.db.register("symbols", pa.table({c: found[c] for c in ("word", "pos", "id")}))
            found = self.db.execute(self.encode_long_words if long else self.encode_words).fetchnumpy()
            if not long or found["step"].max() < STEPS_AT_ONCE:
                return np.asarray(found["id"], np.int32), np.bincount(np.asarray(found["word"]), minlength=len(n))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text end to end, and how many each has."""
        parts, per_text = word_parts(texts)
        parts = parts.dictionary_encode()
        matches = [self.split.findall(p) for p in parts.dictionary.to_pylist()]
        words = pa.array([w for m in matches for w in m], pa.string()).dictionary_encode()
        ids, counts, codes = self.words(words.dictionary)
        codes = codes[words.indices.to_numpy()]
        part_words = np.fromiter(map(len, matches), np.int64, len(matches))
        part_ids = repeated(ids, counts, codes)
        ends = np.append(0, np.cumsum(counts[codes]))
        part_counts = np.diff(ends[np.append(0, np.cumsum(part_words))])
        codes = parts.indices.to_numpy()
        ends = np.append(0, np.cumsum(part_counts[codes]))
        return repeated(part_ids, part_counts, codes), np.diff(ends[np.append(0, np.cumsum(per_text))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each text end to end, and how many each has.  Runs of ids
        that begin with a space repeat often; each is decoded once."""
        text_starts = np.cumsum(counts) - counts
        begins = self.starts_word[ids]
        begins[text_starts[counts > 0]] = True
        begins = np.flatnonzero(begins)
        ends = np.append(begins, len(ids)).astype(np.int32) * 4
        runs = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(np.int32))]).dictionary_encode()
        data, starts = flat_bytes(runs.dictionary)
        tokens, letters = data.view(np.int32), []
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            part = tokens[start : start + TOKENS_AT_ONCE]
            self.db.register("tokens", pa.table({"id": part, "pos": np.arange(len(part))}))
            letters += self.db.execute(DECODE).fetchnumpy()["letters"].tolist()
        plain = np.frombuffer("".join(letters).encode("latin-1"), np.uint8)
        lengths = np.diff(np.append(0, np.cumsum(self.lengths[tokens]))[starts // 4])
        codes = runs.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[codes]))
        return repeated(plain, lengths, codes), np.diff(ends[np.searchsorted(begins, np.append(text_starts, len(ids)))])


def word_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before every space that a visible character follows, where no
    token can cross, and the number of parts of each text."""
    data, starts = flat_bytes(texts)
    after = data[1:]
    # 0xC2 and 0xE1 to 0xE3 may begin white space beyond ASCII.
    visible = (after > 0x20) & (after != 0xC2) & ((after < 0xE1) | (after > 0xE3))
    cut = np.zeros(len(data) + 1, bool)
    cut[np.flatnonzero((data[:-1] == 0x20) & visible)] = True
    cut[starts[:-1][np.diff(starts) > 0]] = True
    cut[len(data)] = False
    begins = np.flatnonzero(cut)
    ends = np.append(begins, len(data)).astype(np.int32)
    parts = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return parts, np.diff(np.searchsorted(begins, starts))


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit numbers)
    of every text, and ``decoded``, the bytes those ids stand for.  Null texts
    count as empty.  ``rank_file`` is the path of a byte-level rank file."""
    ranks = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_rows(ranks)))  # of the vocabulary's size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory(prefix="byte-bpe-") as folder:  # of this task alone
            coder = ByteBpe(*shared.value, folder)
            for rows in text_slices(batches):
                ids, counts = coder.encode(rows.column("text"))
                decoded, lengths = coder.decode(ids, counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts), as_binary(ids.astype("<u4"), counts), as_binary(decoded, lengths)],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )
            coder.db.close()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
