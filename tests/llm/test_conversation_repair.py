import hashlib
import heapq
import random

import pytest

from lifelens.llm.conversation_repair import Repair, repair_conversations, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def _plain(turns):
    """Search all repairs, cheapest and then first in letters first; turns are (role, text, unusable, truncated)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, place, state, out = heapq.heappop(queue)
        if place == len(turns) and state in ("", "a"):
            return cost, audit, out
        if (audit, place, state) in seen:
            continue
        seen.add((audit, place, state))
        then = "a" if state == "u" else "u"
        full = {"u": "user", "a": "assistant"}[then]
        if not audit.endswith("II"):
            heapq.heappush(queue, (cost + 5, audit + "I", place, then, (*out, (full, ""))))
        if place < len(turns):
            role, text, unusable, truncated = turns[place]
            heapq.heappush(queue, (cost + 2, audit + "D", place + 1, state, out))
            if not unusable:
                more = 5 * truncated
                heapq.heappush(queue, (cost + 1 + more, audit + "R", place + 1, then, (*out, (full, text))))
                if role[:1] == then or (role[:1] == "s" and not state):
                    heapq.heappush(queue, (cost + more, audit + "K", place + 1, role[:1], (*out, (role, text))))


def test_repairs_are_the_cheapest_and_first_in_letters():
    # Made-up turns; letters stand for texts.
    draw = random.Random(5)
    for _ in range(600):
        turns = [
            (draw.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), str(i), draw.random() < 0.15, draw.random() < 0.2)
            for i in range(draw.randrange(7))
        ]
        repair = Repair()
        edits = [e for role, text, unusable, cut in turns for e in repair.add(role, text, unusable=unusable, truncated=cut)]
        edits += repair.finish()
        got = repair.cost, "".join(e[0] for e in edits), tuple(e[1:] for e in edits if e[1] is not None)
        assert got == _plain(turns), turns


def test_edits_of_a_long_conversation_are_given_out_early():
    repair, waiting = Repair(), 0
    for i in range(50_000):
        waiting += 1 - sum(e[0] != "I" for e in repair.add(("user", "assistant")[i % 2], "x.", unusable=False, truncated=i % 7 == 0))
        assert waiting < 20
    assert sum(1 for _ in repair.finish()) < 20


@pytest.fixture()
def turns(spark):
    # Made-up conversations: missing numbers and values, repeats, blanks and cut sentences.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 4, "assistant", "Hello!\n", "x"),
        (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 1, None, "Two.", "x"), (2, 2, "assistant", None, "x"),
        (3, None, "assistant", "cut", "x"), (3, 7, "user", "\t \n", "x"), (4, 2, "user", "Alone " * 5000 + ".", "x"),
        (None, 0, "user", "Hm.", "x"), (None, 1, "assistant", "Hm?", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_summaries_and_turns(spark, turns):
    asked = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (9,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, asked).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello!\n")),
        2: (0, 1, 1, 0, 3, 5, "KDRD", digest("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 1, 0, 4, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hm.", "assistant:Hm?")),
    }
    rows = sorted(repair_turns(turns).where("conv_id = 2").collect(), key=lambda r: r.step)
    assert [tuple(r)[1:] for r in rows] == [
        (1, "K", "user", "One."), (2, "D", None, None), (3, "R", "assistant", "Two."), (4, "D", None, None),
    ]
    assert repair_conversations(turns.limit(0)).count() == repair_turns(turns.limit(0)).count() == 0
