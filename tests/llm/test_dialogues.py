"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from clickloom.llm import dialogues

ROW = "conv_id bigint, turn bigint, role string, text string, place string, chunk bigint"


def expected(rows):
    """Faults, cost, edits and result for turns in order, by trying every edit."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            faults[fault] += 1

    @lru_cache(None)
    def best(i, before, inserted):
        """The least (cost, audit, repaired turns) from turn i on, after a turn of the role ``before``."""
        options = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[before]

        def add(cost, edit, said, at, role, more):
            c, audit, rest = best(at, role, more)
            options.append((cost + c, edit + audit, ((said,) if said else ()) + rest))

        if inserted < 3:
            for new in ("user", "assistant"):
                if new[0] in follows:
                    add(2, "I", f"{new}:", i, new[0], inserted + 1)
        if i < len(turns):
            role, text, fault = turns[i]
            add(3, "D", None, i + 1, before, 0)
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] and role[0] in follows:
                    add(cut, "K", f"{role}:{text}", i + 1, role[0], 0)
                for new in ("user", "assistant"):
                    if new[0] in follows:
                        add(2 + cut, "R", f"{new}:{text}", i + 1, new[0], 0)
        return min(options) if options else (10**9, "", ())

    cost, audit, said = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations: any order of roles, blank, cut off and repeated turns, gaps and missing numbers."""
    rng = random.Random(2)
    out = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 4, 6, 9, 25])):
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "Ünd?\n", "no", " \t", "", None]) if rng.random() < 0.5 else f"text {rng.random()}."
            row = (conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "clash", None)
            out += [row] * rng.choice([1, 1, 1, 1, 2, 4])
    return out


@pytest.mark.parametrize("chunk_turns", [256, 2])
def test_equal_to_trying_every_edit(spark, rows, chunk_turns):
    edits = dialogues.find_edits(spark.createDataFrame(rows, ROW).repartition(5), chunk_turns)
    got = {r.conv_id: r for r in dialogues.summarise(edits).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, row in got.items():
        mine = [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        # Turns of one number are ordered by role, the start of the text, and its checksum.
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:64], hashlib.md5(f"{r[1]}\0{r[2]}".encode()).hexdigest()))
        numbers = {r[0] for r in mine} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(row)[1:] == (gaps, *expected([r[1:] for r in mine])), conv


def test_long_run_of_system_turns_passes_costs_from_chunk_to_chunk(spark):
    said = [(1, i, "system", f"Rule {i}.", None, None) for i in range(23)] + [(1, 23, "user", "Why?", None, None)]
    edits = dialogues.find_edits(spark.createDataFrame(said, ROW), 3)
    row = dialogues.summarise(edits).first()
    assert tuple(row)[2:] == expected([r[2:4] for r in said])


def test_repaired_conversations(spark):
    said = [(1, 0, "user", "Hi?", None, None), (1, 1, "user", "Hello?", None, None), (1, 5, "assistant", " ", None, None),
            (2, 0, "user", "", None, None), (None, 0, "user", "Lost.", None, None)]
    got = sorted(tuple(r) for r in dialogues.repair(spark.createDataFrame(said, ROW)).collect())
    assert got == [(1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello?")]
    assert dialogues.repair(spark.createDataFrame([], ROW)).count() == 0
    assert dialogues.summarise(dialogues.find_edits(spark.createDataFrame([], ROW))).count() == 0
