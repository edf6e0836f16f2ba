"""Collocations against counts of every phrase, on small made-up rows and a whole table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clickloom.llm import collocations

DOC = "doc_id bigint, text string, lang string, n bigint, words string"


def expected(rows, support=30, longest=4, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        absorbed = {
            q[i : i + m] for q, b in found.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
            if 100 * b >= 80 * f[q[i : i + m]]}
        scored = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with fixed phrases, odd texts and copies."""
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "B", "b", "é", "É", "7", "new york", "zu\tdem x", "c", "d"])
    text = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\r\n", "."]) for _ in range(n))
    made = [(i, text(rng.randint(0, 80)), rng.choice(["en", "de", None, "und", ""]), None, "clash") for i in range(300)]
    made += [(300, None, "en", None, None), (301, "", None, None, None), (302, " .\t", "de", None, None)]
    return made + made[:20] + [(303, text(4000), "en", 1, None), (304, "one two", "rare", 1, None)]


@pytest.mark.parametrize("support, longest, top, parts", [(30, 4, 2000, 3), (5, 3, 7, 40), (40, 2, 2000, 1)])
def test_equal_to_counts_of_every_phrase(spark, rows, support, longest, top, parts):
    docs = spark.createDataFrame(rows, DOC).repartition(parts)
    got = sorted(tuple(r) for r in collocations.collocations(docs, support, longest, top=top).collect())
    want = expected([(r[1], r[2]) for r in rows], support, longest, top)
    assert got == want and want


def test_report_equals_counts_over_the_whole_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang").collect()
    got = sorted(tuple(r) for r in collocations.collocation_report(spark, odd).collect())
    assert got == expected([tuple(d) for d in docs]) and got


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOC)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, None, None, None, None)], DOC)).count() == 0
