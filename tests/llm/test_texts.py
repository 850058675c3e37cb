"""The text operators against plain statements of what they return, on small
made-up rows with null, empty, repeated and odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vinlake.llm.byte_bpe import SPLIT, encode_and_decode, read_ranks
from vinlake.llm.exact_dedup import duplicates_in_batches, exact_duplicates, new_index
from vinlake.llm.language_id import identify, train
from vinlake.llm.language_model import count_words, score_documents
from vinlake.llm.near_dedup import near_duplicates
from vinlake.llm.packing import pack, token_pieces
from vinlake.llm.suffix_dedup import LENGTH, remove_repeats, segments
from vinlake.llm.token_files import read_token_files, write_token_files
from vinlake.llm.work import BATCH_BYTES, map_texts
from vinlake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, row_key string, removed string"
SYLLABLES = {"en": ["th", "he", "ing", "er", "and", "ly"], "de": ["sch", "ei", "ung", "ü", "ich", "zw"], "xx": []}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [(i, made_up_text(rng, lang, rng.randint(1, 120)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    passage = made_up_text(rng, "en", 70)
    texts += [(100 + i, f"{made_up_text(rng, 'en', 20)} {passage} {made_up_text(rng, 'de', 9 * i)}", "en") for i in range(4)]
    long = texts[1][1] + " " + made_up_text(rng, "de", 300)
    near = long.split(" ")
    near[150] = "Another"
    texts += [(200, long, "de"), (201, " ".join(near), "de"), (202, long.replace(" ", "\n"), "de"), (203, long + "\t ", None)]
    texts += [(300, None, "en"), (301, "", "de"), (302, " \t\n", None), (303, "12 34 !", "en"), (303, "12 34 !", "en"), (None, "a word", None)]
    texts += [(400, "a" * 3000, "en"), (401, "Ünï 漢字 😀 don't <|endoftext|>  x\u00a0y", None), (402, "ab" * 5000, None)]
    return [(i, t, lang, "clash", "clash") for i, t, lang in texts]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sorted_rows(found):
    return sorted((tuple(r) for r in found), key=repr)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, rows, nothing):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1] is not None, m[1]))[1]
        want += [(i, keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for _, i in members]
    found = exact_duplicates(docs)
    assert sorted_rows(found.select("doc_id", "keep_id", "group_size", "text_sha256").collect()) == sorted_rows(want)
    assert found.where("kept").count() == len(groups)
    assert exact_duplicates(nothing).count() == 0


def test_exact_duplicates_against_an_earlier_batch(spark, docs):
    index = new_index(spark)
    first = exact_duplicates(docs.where("doc_id < 30"), index)
    assert first.where("kept").count() == first.select("text_sha256").distinct().count()
    second = exact_duplicates(docs.where("doc_id < 40"), index)
    assert {r["doc_id"] for r in second.where("kept").collect()} == set(range(30, 40))


def test_near_duplicates(docs, rows, nothing):
    bags = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter())
    label = list(range(len(rows)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = sum((a & b).values())
            if shared and shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                label = [label[j] if x == label[i] else x for x in label]
    members = {}
    for (i, *_), own in zip(rows, label, strict=True):
        members.setdefault(own, []).append(i)
    want = [(i, min(ids, key=lambda x: (x is not None, x))) for ids in members.values() for i in ids]
    found = near_duplicates(docs)
    assert found.where("kept").count() == len(members)
    assert sorted_rows(found.select("doc_id", "class_id").collect()) == sorted_rows(want)
    assert (203, 200) in want
    assert near_duplicates(nothing).count() == 0


def test_many_short_texts_in_one_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 30_000)
    try:
        texts = spark.range(0, 20_000, 1, 1).selectExpr("id as doc_id", "concat_ws(' ', id, id + 1, id * 7, 'x', id) as text")
        assert near_duplicates(texts).where("kept").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])

    texts = spark.range(0, 5000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 500) as text")
    found = map_texts(texts, sizes, "n long, size long").collect()
    assert sum(r["n"] for r in found) == 5000
    assert max(r["size"] for r in found) < 1.1 * BATCH_BYTES


def test_exact_duplicates_in_batches(spark):
    rows = [(1, "a  b c"), (2, "abc"), (3, "ab c"), (4, "x"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = duplicates_in_batches([docs.where("length(text) > 4"), docs.where("not coalesce(length(text) > 4, false)")])
    want = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), (4, 4, 1, True), (5, 5, 2, True), (6, 5, 2, False)]
    assert sorted_rows(found.drop("text_sha256").collect()) == want


def test_remove_repeats(docs, rows, nothing):
    texts = [(text or "").encode() for _, text, *_ in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for (i, *_), t in zip(rows, texts, strict=True):
        gone, end = bytearray(len(t)), 0
        for p in range(len(t) - 199):
            if seen[t[p : p + 200]] > 1:
                for q in range(max(p, end), p + 200):
                    gone[q] = 1
                end = p + 200
        spans = [(m.start(), m.end()) for m in re.finditer(b"\x01+", bytes(gone))]
        want.append((i, len(t), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    found = remove_repeats(docs).select("doc_id", "n_bytes", "removed", "kept").collect()
    assert sorted_rows((r[0], r[1], [tuple(s) for s in r[2]], bytes(r[3])) for r in found) == sorted_rows(want)
    assert any(w[2] for w in want)
    assert remove_repeats(nothing).count() == 0


def test_different_segments_have_different_hashes():
    rng, hashes = np.random.default_rng(7), []
    for _ in range(40):  # 200,000 texts of one string each
        data = rng.integers(97, 123, 5000 * LENGTH).astype(np.uint8)
        text, *_, content = segments(data, np.arange(5001) * LENGTH)
        assert len(text) == 5000
        hashes.append(content)
    assert len(np.unique(np.concatenate(hashes))) == 200_000


def test_languages(docs, rows, nothing):
    found = identify(docs, train(docs.where("doc_id < 40"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) and 0 <= r["score"] <= 1
    held_out = [r for r in found if 40 <= (r["doc_id"] or 0) < 60 and len(r["text"]) > 30]
    assert all(r["lang_pred"] == r["lang"] for r in held_out)
    assert {r["lang_pred"] for r in identify(docs, train(nothing)).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rng = random.Random(6)
    rows = [(made_up_text(rng, "en", 30), "en") for _ in range(2000)] + [(made_up_text(rng, "de", 60), "de") for _ in range(4)]
    model = train(spark.createDataFrame(rows, "text string, lang string"), rows=40)
    fresh = spark.createDataFrame([(made_up_text(rng, lang, 40), lang) for lang in ["en", "de"] * 5], "text string, lang string")
    assert all(r["lang_pred"] == r["lang"] for r in identify(fresh, model).collect())


def test_a_hundred_languages(spark):
    """Every made-up language has five words of its own."""
    words = {f"l{i:03}": [f"{i:03}{w}x" for w in ("ka", "lo", "mi", "ne", "pu")] for i in range(100)}
    text = lambda rng, lang: " ".join(rng.choices(words[lang], k=40))
    schema, rng = "text string, lang string", random.Random(8)
    model = train(spark.createDataFrame([(text(rng, lang), lang) for lang in words for _ in range(3)], schema))
    fresh = spark.createDataFrame([(text(rng, lang), lang) for lang in words], schema)
    assert all(r["lang_pred"] == r["lang"] for r in identify(fresh, model).collect())


def test_packed_pieces(docs, rows, nothing):
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    want = []
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(i, p // 64, p, tuple(ids[p : p + 64])) for p in range(0, len(ids), 64)]
    packed = pack(token_pieces(docs, file, size=64), size=64).collect()
    read = lambda ids: tuple(int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4))
    assert sorted_rows((r["doc_id"], r["piece"], r["start"], read(r["ids"])) for r in packed) == sorted_rows(want)
    sequences = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in packed) // 64) + 1
    assert pack(token_pieces(nothing, file)).count() == 0


def test_token_files(spark, docs, rows, nothing):
    file = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    path = new_work_dir(spark, "token-test")
    write_token_files(docs, path, file)
    start = 0
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    texts = {i: text for i, text, *_ in rows}
    for r in found:
        want = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        assert zlib.crc32(r["ids"]) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in want))
        start += len(want)
    empty = new_work_dir(spark, "token-test")
    write_token_files(nothing, empty, file)
    assert read_token_files(spark, empty).count() == 0


def test_byte_tokens(docs, rows, nothing):
    import tiktoken

    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(file), special_tokens={})
    want = []
    for i, text, *_ in rows:
        ids = coder.encode_ordinary(text or "")
        want.append((i, len(ids), b"".join(t.to_bytes(4, "little") for t in ids), (text or "").encode()))
    found = encode_and_decode(docs, file).collect()
    assert sorted_rows((r[0], r[1], bytes(r[2]), bytes(r[3])) for r in found) == sorted_rows(want)
    assert encode_and_decode(nothing, file).count() == 0


def test_document_probabilities(docs, rows, nothing):
    import math

    words = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    learned = docs.where("doc_id < 40")
    count = Counter(w for i, text, *_ in rows if i is not None and i < 40 for w in words(text))
    n, distinct = sum(count.values()), len(count)
    found = score_documents(docs, count_words(learned), tokenizer_file("piece_bpe_32k.model")).collect()
    want = []
    for i, text, *_ in rows:
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words(text))
        want.append((i, len(words(text)), sum(w in count for w in words(text)), n, f"{base:.5f}"))
    assert sorted_rows((*r[:4], f"{r['base_score']:.5f}") for r in found) == sorted_rows(want)
    assert all(-math.inf < r["score"] < 0 for r in found)
    assert score_documents(nothing, count_words(nothing), tokenizer_file("piece_bpe_32k.model")).count() == 0
