"""Repetition rules against a plain search for repeated strings of words."""

import random
import re
from collections import Counter

import pytest

from vinlake.llm import repetition
from vinlake.llm.repetition import judge_repetition

WORD = r"[^\x20\x09-\x0D]+"


def longest_from(units, i):
    """Units from ``i`` on that also start at another place."""
    best = 0
    for j in range(len(units)):
        k = 0
        while j != i and max(i, j) + k < len(units) and units[i + k] == units[j + k]:
            k += 1
        best = max(best, k)
    return best


def expected(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        lines += bool(re.search(WORD, line)) and line in seen
        seen.add(line)
    units = []
    for w in words:
        data = w.encode()
        units += [data[i : i + 1] for i in range(len(data))] if len(data) > repetition.SPELLED_OUT else [(data,)]
    size = [len(u) if isinstance(u, bytes) else len(u[0]) for u in units]
    gone, longest = set(), 0
    for i in range(len(units)):
        k = longest_from(units, i)
        if sum(size[i : i + k]) >= repetition.LEAST_REPEAT:
            gone |= set(range(i, i + k))
            longest = max(longest, sum(size[i : i + k]))
    total = max(1, sum(size))
    share, longest = sum(size[i] for i in gone) / total, longest / total
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    kept = not failed and share <= repetition.COVERED_SHARE and longest <= repetition.LONGEST_SHARE
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, lines, len(repeated), round(share, 9), round(longest, 9), failed, kept)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    prose = lambda n, k=5: " ".join("".join(rng.choices("abcdeé漢#", k=rng.randint(1, k))) for _ in range(n))
    passage = prose(30)
    odd = [None, "", " \n\t", "one", "one two", "a a a a", "x" * 300, "漢字かな" * 40, "same\nline\nsame\n\n\nsame "]
    return odd + [
        prose(120), prose(120, 1), prose(60) + " " + passage + "\n" + prose(40) + " " + passage,
        passage * 2, f"{prose(200)} {passage} {prose(200)} {passage}", "\n".join([prose(9)] * 9 + [prose(60)]), prose(400, 2), prose(120),
    ]


def test_repetition(spark, texts):
    rows = [(i, t, "clash", 1.5) for i, t in enumerate(texts)] + [(None, texts[-1], "clash", None), (3, "one", None, None), (3, "one", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words double")
    found = [(r[0], *r[1:6], round(r[6], 9), round(r[7], 9), *r[8:]) for r in judge_repetition(docs).collect()]
    want = [(i, *expected(t)) for i, t, *_ in rows]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want if w[1] >= 50 and not w[-2]} == {True, False}
    assert judge_repetition(docs.limit(0)).count() == 0
