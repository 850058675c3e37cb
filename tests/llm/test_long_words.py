"""Text without spaces: the same results as for short words, at a bounded cost."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from vinlake.llm.byte_bpe import SPLIT, ByteBpe, merge_rows, read_ranks
from vinlake.llm.language_model import Lattice
from vinlake.llm.queries import tokenizer_file


def glued(rng, letters, n):
    return "".join(rng.choices(letters, k=n))


@pytest.fixture(scope="module")
def coder(tmp_path_factory):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return ByteBpe(ranks, merge_rows(ranks), str(tmp_path_factory.mktemp("spill"))), plain


def test_ids_of_long_words(coder):
    coder, plain = coder
    rng = random.Random(5)
    letters = ["a", "ab", "aab", "etaoinshr", "漢字かなのでああ", "зываетсян", "-=", "0123456789", "abcdefghijklmnopqrstuvwxyzéü"]
    texts = [glued(rng, s, n) for s in letters for n in (399, 401, 1500)] + ["", "two words " + glued(rng, "the", 900)]
    ids, counts = coder.encode(pa.array(texts))
    ends = np.append(0, np.cumsum(counts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [plain.encode_ordinary(t) for t in texts]
    endless = glued(rng, "etaoinshrdlu", 250_000)
    ids, counts = coder.encode(pa.array([endless]))
    assert coder.decode(ids, counts)[0].tobytes().decode() == endless


def all_splits(word, scores):
    total = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        total[end] = sum(total[start] * math.exp(scores[word[start:end]]) for start in range(end) if word[start:end] in scores)
    return math.log(total[-1])


def test_probabilities_of_long_words():
    rng = random.Random(6)
    pieces = {b" ", b"a", b"b", b"c", *(glued(rng, "abc", rng.randint(2, 7)).encode() for _ in range(60)), b" ab"}
    scores = {p: -rng.uniform(0.5, 4) for p in pieces}
    words = [glued(rng, "abc", n) for n in (1, 2, 3, 9, 9, 60, 63, 64, 65, 150, 200)] + ["", "aaaa"]
    found = Lattice(scores).words(pa.array(words))
    assert found == pytest.approx([all_splits(b" " + w.encode(), scores) for w in words])
    assert len(Lattice(scores).words(pa.array([], pa.string()))) == 0
    assert np.isfinite(Lattice(scores).words(pa.array([glued(rng, "abc", 250_000), "a"]))).all()
