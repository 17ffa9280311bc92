"""Exact copies against a plain grouping of small rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from strata.llm import content_sort

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def expected(rows, largest):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return found, len(groups)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    heads = ["", "a" * 70, "É" * 40]   # longer than what range boundaries compare
    texts = ["Same", "sAME", "École", "école", "", None, "x" * 200_000, "X" * 200_000, *[h + rng.choice("aAbBcdÉé ") * rng.choice([1, 2]) for h in heads for _ in range(60)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, "Very common") for i in range(400)]
    rng.shuffle(rows)
    return [*rows, (None, "same"), (None, "alone"), (None, "alone"), rows[5], rows[5]]


@pytest.mark.parametrize("largest, piece_rows", [(True, 50_000), (False, 50_000), (True, 7)])
def test_copies_equal_a_plain_grouping(spark, rows, largest, piece_rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep_id string").repartition(5)
    found = content_sort.exact_copies(docs, largest=largest, piece_rows=piece_rows).collect()
    wanted, groups = expected(rows, largest)
    assert sorted([(r.id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == sorted(wanted, key=str)
    kept = [r for r in found if r.kept]
    assert len(kept) == groups and all(r.id == r.keep_id for r in kept)


def test_kept_rows_come_back_whole(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], ["doc_id", "text", "a.b", "ROW"])
    found = content_sort.without_copies(docs)
    assert found.columns == docs.columns and found.count() == expected(rows, False)[1]
    assert set(found.collect()) <= set(docs.collect())
    assert content_sort.without_copies(docs.limit(0)).count() == 0
