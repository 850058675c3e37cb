"""URL verdicts and nearest neighbours against brute force on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from vinlake.llm.nearest import nearest_neighbours
from vinlake.llm.suffix_dedup import match_lengths
from vinlake.llm.token_files import pack_ids, unpack_ids
from vinlake.llm.url_filter import build_cascade, is_listed, judge_urls


RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def test_verdicts(spark):
    hosts = ["example.org", "www.Example.ORG", "notexample.org", "a.com", "com", "org", "x.net", "", "user@b.com:80"]
    paths = ["", "/", "/es", "/es/", "/en/12?q=/de/", "/fr/#x", "/de/", "//fr/", "/de"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no address", "a://b://com/fr/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in judge_urls(pages, spark.createDataFrame(RULES, "action string, host string, path string")).collect()}
    for i, url in enumerate(urls):
        rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
        rest = rest.split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, a) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, rule, verdict), url
    none = spark.createDataFrame([], "action string, host string, path string")
    assert judge_urls(pages, none).where("rule is null and verdict = 'allow'").count() == len(urls)


def test_cascade_is_exact(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 10 == 0).alias("listed")).checkpoint()
    levels = build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(is_listed(levels, F.col("key")) != F.col("listed")).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(600, 16))]
    vectors[7] = vectors[100]
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 600, 100):
        near = sorted((math.dist(vectors[q], v), i) for i, v in enumerate(vectors) if i != q)[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(abs(s - math.dist(vectors[q], vectors[i])) < 1e-9 for _, i, s in mine)
        hits += len({i for _, i in near} & {m[1] for m in mine})
    assert hits >= 54 and {r["query_id"] for r in found} == set(range(0, 600, 100))


def test_match_lengths():
    rng = random.Random(1)
    for _ in range(50):
        parts = ["".join(rng.choices("ab", k=rng.randint(1, 25))).encode() for _ in range(4)]
        text = b"\xff" + b"\xff".join(parts) + b"\xff"
        found = match_lengths(np.frombuffer(text, np.uint8))
        for i in range(len(text)):
            whole = text[i:].split(b"\xff")[0]
            longest = max(n for n in range(len(whole) + 1) if n == 0 or any(text.startswith(whole[:n], j) for j in range(len(text)) if j != i))
            assert found[i] == longest


def test_packed_ids_of_any_size():
    rng = np.random.default_rng(4)
    ids = (rng.integers(0, 1 << 63, 5000).astype(np.uint64) >> rng.integers(0, 63, 5000).astype(np.uint64)) * np.uint64(2)
    counts = np.array([0, 1, 255, 256, 257, 4000, 231])
    words, first, apart, blocks = pack_ids(ids, counts)
    length = np.concatenate([[min(256, n - k) for k in range(0, n, 256)] for n in counts if n]).astype(np.int64)
    assert blocks.sum() == len(length) and len(apart) == (ids >= 1 << 60).sum()
    assert (unpack_ids(words, first, length, apart) == ids).all()
