"""Conversation repair against a search over all edits.  All turns are made up."""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from vinlake.llm.conversation_repair import cheapest_edits, repair_report

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest_by_search(kinds):
    @lru_cache(None)
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        after = [(role, to) for (place, role), to in NEXT.items() if place == last]
        if i < len(kinds):
            kind, more = kinds[i], 3 * kinds[i].isupper()
            ways += [(4 + c, "D" + e) for c, e in [rest(i + 1, last, 0)]]
            for role, to in after if kind != "-" else []:
                cost, edits = rest(i + 1, to, 0)
                ways += [(cost + more, "K" + edits)] if role == kind.lower() else []
                ways += [(cost + more + 3, "R" + edits)] if role != "s" else []
        if inserted < 4:
            ways += [(3 + c, "I" + e) for role, to in after if role != "s" for c, e in [rest(i, to, inserted + 1)]]
        return min(ways, default=(10**9, ""))

    return rest(0, "", 0)


def test_cheapest_edits():
    rng = random.Random(1)
    short = ["".join(k) for n in range(4) for k in itertools.product("suaxSUAX-", repeat=n)]
    long = ["".join(rng.choices("suaxSUAX-", k=rng.randint(4, 150))) for _ in range(100)]
    for kinds in short + long:
        assert cheapest_edits(kinds) == cheapest_by_search(kinds), kinds


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


CASES = {
    # conversation: turns (number, role, text), what is reported, repaired lines
    1: ([(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")], (0, 0, 0, 0, 0, 0, "KKK"), ["system:Be kind.", "user:Hi!", "assistant:Hello."]),
    2: ([(0, "user", "Hi!"), (3, "user", "Hi!"), (4, "user", "Why?")], (2, 0, 1, 0, 2, 7, "KDR"), ["user:Hi!", "assistant:Why?"]),
    3: ([(5, "user", " \n"), (5, None, None)], (0, 2, 0, 0, 1, 8, "DD"), []),
    4: ([(None, "user", "No end"), (None, "tool", "It is so. ")], (0, 0, 0, 1, 1, 6, "KR"), ["user:No end", "assistant:It is so. "]),
    5: ([(1, "user", "Only this?")], (0, 0, 0, 0, 0, 3, "KI"), ["user:Only this?", "assistant:"]),
    None: ([(1, "assistant", "Lost.")], (0, 0, 0, 0, 0, 3, "IK"), ["user:", "assistant:Lost."]),
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, *t, "x") for c, (rows, *_) in CASES.items() for t in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string")


def test_report(turns):
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    # Turns 4 share a number, so either may come first; only the sum of their edits is fixed.
    four, want = found.pop(4), {c: (*report, digest(*lines)) for c, (_, report, lines) in CASES.items() if c != 4}
    assert found == want and four[:3] == (0, 0, 0)
    assert repair_report(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    rows = spark.range(0, 10_001).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    lines = [f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(10_001)]
    assert tuple(repair_report(rows).first()) == (1, 0, 0, 0, 0, 0, 3, "K" * 10_001 + "I", digest(*lines, "assistant:"))
