"""Periodic runs against a search of every period in small texts."""

from __future__ import annotations

import random

import pytest

from strata.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return [(start, length, q) for (start, length), q in sorted(found.items(), key=lambda r: (r[0][0], r[1]))]


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("tile", [1 << 17, 64])
def test_runs_equal_a_search_of_every_period(spark, tile):
    rng = random.Random(9)

    def text():
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 19, 40]))]
            words += part * rng.choice([1, 2, 4, 5, 9]) + part[:rng.randrange(len(part))]
        return rng.choice([" ", "\n", " \t "]).join(words)

    texts = [text() for _ in range(250)] + [None, "", " ", "a", "É " * 6, "é " * 5, "a " * 3000, "x\x85y " * 7, "a a\x0ba a\x1ca a a a a a"]
    texts += [texts[0], " ".join(f"w{i % 700}" for i in range(3100))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, RUNS long").repartition(3)
    found = periodic_runs.collapsed(periodic_runs.periodic_runs(docs, carry=["doc_id", "RUNS"], tile=tile)).collect()
    assert sorted(r.document.RUNS for r in found) == list(range(len(texts)))
    for r in found:
        words = [w.decode() for w in (texts[r.document.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, plain_collapse(words, runs)), r.document.doc_id
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    text = ("word " * 50 + "x" * 300 + "\n") * 20
    chunks = list(periodic_runs._chunks(memoryview(text.encode()), 100))
    assert len(chunks) > 20 and b"".join(chunks).split() == text.encode().split() and [w for c in chunks for w in c.split()] == text.encode().split()
