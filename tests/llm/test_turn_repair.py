"""Repaired conversations against a search that tries every sequence of edits.

All conversations here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

import pytest

from flatlens.llm import turn_repair as R
from tests.oracle import assert_same_rows

SCHEMA = "conv_id long, turn int, role string, text string, place string, segment long"
WS = "\x20\x09-\x0D"


def _faults(rows):
    found = ""
    for i, (role, text) in enumerate(rows):
        if not re.search(f"[^{WS}]", text):
            found += "b"
        elif (role, text) in rows[:i]:
            found += "d"
        else:
            found += "-" if re.search(rf"[.!?][{WS}]*\Z", text) else "t"
    return found


@lru_cache(maxsize=None)
def _cheapest(roles, faults):
    """(cost, edits, resulting initials) by trying all edits and all roles for changed or inserted turns."""
    best = (2 * len(roles), "D" * len(roles), "")
    for inserts in range(2 * len(roles) // 5 + 1):
        for edits in set(product("DIKR", repeat=len(roles) + inserts)):
            if edits.count("I") != inserts:
                continue
            cost, options, i = 5 * inserts, [], 0
            for e in edits:
                if e == "I":
                    options.append("ua")
                    continue
                if e == "D":
                    cost += 2
                elif faults[i] in "bd":
                    cost = 999
                else:
                    cost += (e == "R") + 5 * (faults[i] == "t")
                    options.append("ua" if e == "R" else roles[i])
                i += 1
            if (cost, "".join(edits)) < best[:2]:
                for written in product(*options):
                    if re.fullmatch("(s?(ua)+)?", "".join(written)):
                        best = (cost, "".join(edits), "".join(written))
    return best


def _expected(conversations):
    report, texts = [], []
    for conv_id, rows in conversations.items():
        rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
        numbers = {r[0] for r in rows} - {None}
        rows = [(role or " ", text if text is not None else " ") for _, role, text in rows]
        roles, faults = "".join(r[0][0] for r in rows), _faults(rows)
        cost, edits, written = _cheapest(roles, faults)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        report.append((conv_id, gaps, *[faults.count(f) for f in "bdt"], illegal, cost, edits))
        left, names, lines = iter(rows), iter(written), []
        for e in edits:
            row = None if e == "I" else next(left)
            if e != "D":
                initial = next(names)
                role = row[0] if e == "K" else {"u": "user", "a": "assistant"}[initial]
                lines.append(f"{role}:{row[1] if row else ''}")
        if lines:
            texts.append((conv_id, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return report, texts


def _conversations():
    rng = random.Random(8)
    texts = ["Yes.", "No", "Why? ", "So be it!\n", " \t", "", None, "Yes.", "x" * 100_000 + "."]
    roles = ["user", "user", "assistant", "assistant", "system", None, "tool"]
    made = {i: [(rng.choice([None, k, k, k + 3]), rng.choice(roles), rng.choice(texts)) for k in range(rng.randrange(1, 6))]
            for i in range(120)}
    made[500] = [(1, "user", "Hello.")] * 5
    made[501] = [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(4)]
    made[None] = [(1, "user", "Hi."), (2, "assistant", "Hi."), (2, "assistant", "Hi.")]
    return made


@pytest.mark.parametrize("bits", [R.SEGMENT_BITS, 1, 0])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(R, "SEGMENT_BITS", bits)
    made = _conversations()
    rows = [(conv_id, *row, "x", 1) for conv_id, own in made.items() for row in own]
    random.Random(1).shuffle(rows)
    report, turns = R.repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected, digests = _expected(made)
    assert_same_rows(report.collect(), expected)
    assert_same_rows(R.conversation_digests(turns).collect(), digests)


def test_no_turns(spark):
    report, turns = R.repair_conversations(spark, spark.createDataFrame([], SCHEMA))
    assert report.collect() == turns.collect() == R.conversation_digests(turns).collect() == []


def test_a_long_conversation_is_repaired_in_segments_as_in_one_piece():
    rng = random.Random(2)
    roles, faults = "".join(rng.choices("uas ", (9, 9, 1, 1), k=3000)), "".join(rng.choices("bdt-", (1, 1, 1, 9), k=3000))
    whole = R.cheapest_edits(roles, faults, "", R.SOUND_ENDS, True)
    segments = []
    for start in range(0, 3000, 100):
        cut = slice(start, start + 100)
        ends = [(end,) for end in R.LAST] if start < 2900 else [R.SOUND_ENDS]
        ways = [(a, b[0], *R.cheapest_edits(roles[cut], faults[cut], a, b, start == 2900)) for a in R.LAST for b in ends]
        segments.append({"place": start, "roles": roles[cut], "faults": faults[cut],
                         "ways": [dict(zip(("start", "end", "cost", "edits"), w)) for w in ways if w[2] < R.inf]})
    found = R._chain_segments(iter(segments))
    assert (found["cost"], found["audit"]) == whole
