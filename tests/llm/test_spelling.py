"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from vinlake.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants(spark):
    rng = random.Random(9)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(40)]
    words = [w for w in stems for _ in range(rng.choice((3, 5, 6, 30, 200, 1100)))] + ["short"] * 9
    words += ["oooooo"] * 200 + ["ooooooo"] * 30 + ["oooooooo"] * 5 + ["ooooob"] * 7
    rng.shuffle(words)
    rows = [(words[i : i + 50], "x") for i in range(0, len(words), 50)] + [(None, None), ([None, ""], None)]
    found = spelling_variants(spark.createDataFrame(rows, "words array<string>, n string"))
    n = {w: c for w, c in Counter(words).items() if c >= 5 and len(w) >= 6}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: o if o and n[o] >= 5 * n[w] else None for w, o in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in found.collect()} == want
    assert any(form[w] not in (None, root(w)) for w in n)
    assert spelling_variants(spark.createDataFrame([], "words array<string>")).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Straßen-BAHNHOF, x1abcdef ÉCOLES2abc",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(letter_runs(F.col("text"))).collect()] == [["straßen", "bahnhof", "abcdef", "Écoles"], [], None]
