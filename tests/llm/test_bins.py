"""The search for few training sequences, on counts of lengths alone."""

import itertools
import random
from functools import cache

import numpy as np

from vinlake.llm.packing import complete_bins, completions


def counted(pieces, size):
    return np.bincount(pieces, minlength=size).astype(np.int64)


def used(counts, size):
    fillings = complete_bins(counts, size)
    packed = np.zeros_like(counts)
    for times, lengths in fillings:
        assert times > 0 and sum(lengths) <= size
        np.add.at(packed, lengths, times)
    assert (packed == counts).all()
    return sum(times for times, _ in fillings)


def test_few_lengths_fill_every_sequence():
    counts = np.zeros(2048, np.int64)
    counts[[820, 307, 696, 656]] = 1000, 4000, 2000, 1000
    assert used(counts, 2048) == 2000  # 820 + 4 * 307 and 2 * 696 + 656


def test_completions_are_the_undominated_sets():
    rng = random.Random(3)
    for _ in range(150):
        room = rng.randint(4, 16)
        pieces = sorted(rng.choices(range(2, room + 1), k=rng.randint(1, 7)))
        fitting = {c for k in range(len(pieces) + 1) for c in itertools.combinations(pieces, k) if sum(c) <= room}

        def dominated(chosen, pieces=pieces, room=room):
            outside = set((counted(pieces, room + 1) - counted(list(chosen), room + 1)).nonzero()[0])
            parts = [c for k in range(len(chosen) + 1) for c in itertools.combinations(chosen, k)]
            return any(sum(p) <= x <= sum(p) + room - sum(chosen) and p != (x,) for p in parts for x in outside)

        found = [tuple(sorted(c)) for c in completions(counted(pieces, room + 1).tolist(), room, room) if c is not None]
        assert len(found) == len(set(found))
        assert set(found) == {c for c in fitting if not dominated(c)}


def test_small_packings_are_the_best_ones():
    size = 20

    @cache
    def best(pieces):
        if not pieces:
            return 0
        rest = pieces[:-1]
        sets = {c for k in range(len(rest) + 1) for c in itertools.combinations(range(len(rest)), k) if sum(rest[i] for i in c) + pieces[-1] <= size}
        return 1 + min(best(tuple(n for i, n in enumerate(rest) if i not in c)) for c in sets)

    rng = random.Random(4)
    for _ in range(60):
        pieces = tuple(sorted(rng.choices(rng.sample(range(3, 16), 4), k=9)))
        assert used(counted(pieces, size), size) == best(pieces)
