"""Find licence notices in files through their rarest words.

The corpus tells how rare each word of the licence templates is. Only the rarest words of a
template are looked up in a file; those that agree on where the template would begin make a
candidate, which is then compared word by word and must contain the template's key phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.arrow import annotate, lists, slices
from strata.llm.shipping import ship_code

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Usual notices: label, text, and the phrase in it that must be there word for word.
TEMPLATES = [
    ("mit", "Released under the MIT License.", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "attribution noncommercial"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "attribution sharealike"),
]
#: Rarest words looked up for each template, and the part of them that must agree on a place.
ANCHORS, AGREEING = 4, 0.5
#: Part of a template, weighted by rarity, that a notice must repeat.
LEAST_SCORE = 0.8
RESULT = "n_words long, phrases array<struct<label:string,start:int>>, notices array<struct<label:string,start:int,score:double>>"


def _split(texts: list[str]) -> list[np.ndarray]:
    w = words.split(pa.array(texts, pa.string()), words.ALPHANUMERIC)
    return np.split(words.hashes(w, words.ALPHANUMERIC), w.first[1:-1])


class Index(NamedTuple):
    """Templates and phrases as word numbers, and the places in templates where each rare word stands."""

    vocabulary: np.ndarray
    phrases: list[tuple[str, np.ndarray]]
    templates: list[tuple[str, np.ndarray, np.ndarray, slice]]  # label, words, weights, place of the key phrase
    posted: np.ndarray
    template: np.ndarray
    place: np.ndarray
    needed: np.ndarray


def vocabulary() -> np.ndarray:
    return np.unique(np.concatenate(_split([t for _, t, _ in TEMPLATES] + list(PHRASES.values()))))


def document_counts(docs: DataFrame, text_column: str, known: np.ndarray) -> np.ndarray:
    """In how many documents each known word occurs, and as the last number how many documents there are."""
    ship_code(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            for start, stop in slices(texts):
                w = words.split(texts.slice(start, stop - start), words.ALPHANUMERIC)
                number = words.find(known, words.hashes(w, words.ALPHANUMERIC))
                seen = np.zeros((stop - start, len(known)), bool)
                seen[w.text[number >= 0], number[number >= 0]] = True
                total[:-1] += seen.sum(0)
                total[-1] += stop - start
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["word", "n"])

    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    found = texts.mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(len(known) + 1, np.int64)
    for word, n in found:
        counts[word] = n
    return counts


def build_index(known: np.ndarray, counts: np.ndarray) -> Index:
    rarity = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
    numbers = lambda texts: [np.searchsorted(known, h) for h in _split(texts)]
    templates, postings, needed = [], [], []
    for t, (text, key) in enumerate(zip(numbers([t for _, t, _ in TEMPLATES]), numbers([k for _, _, k in TEMPLATES]))):
        at = next(i for i in range(len(text)) if np.array_equal(text[i:i + len(key)], key))
        templates.append((TEMPLATES[t][0], text + 1, rarity[text], slice(at, at + len(key))))
        rarest = sorted(range(len(text)), key=lambda i: (-rarity[text[i]], i))[:ANCHORS]
        postings += [(text[i], t, i) for i in rarest]
        needed.append(int(np.ceil(AGREEING * len(rarest))))
    postings.sort()
    word, template, place = np.array(postings).T
    return Index(known, [(k, n + 1) for k, n in zip(PHRASES, numbers(list(PHRASES.values())))], templates,
                 np.bincount(word, minlength=len(known)), template, place, np.array(needed))


def find_notices(texts: pa.Array, index: Index) -> list[pa.Array]:
    """The columns of RESULT for each text."""
    w = words.split(texts, words.ALPHANUMERIC)
    n = len(texts)
    longest = max(len(t) for _, t, _, _ in index.templates)
    # all word numbers in a row, 0 for other words and after each text; room for notices that are cut off
    begins = longest + w.first[:-1] + np.arange(n)
    row = np.zeros(len(w.starts) + n + 2 * longest, np.int64)
    row[longest + np.arange(len(w.starts)) + w.text] = words.find(index.vocabulary, words.hashes(w, words.ALPHANUMERIC)) + 1
    at = np.flatnonzero(row)
    owner = lambda places: np.searchsorted(begins, places, "right") - 1

    named = [(k, at[np.all(row[at[:, None] + np.arange(len(p))] == p, axis=1)]) for k, (_, p) in enumerate(index.phrases)]
    label, place = np.concatenate([np.full(len(p), k) for k, p in named]), np.concatenate([p for _, p in named])
    order = np.lexsort((label, place))
    label, place = label[order], place[order]
    by = owner(place)
    phrases = pa.StructArray.from_arrays([pa.array([index.phrases[k][0] for k in label], pa.string()), pa.array((place - begins[by]).astype(np.int32))], ["label", "start"])

    posted = index.posted[row[at] - 1]
    entry = words.ranges((np.cumsum(index.posted) - index.posted)[row[at] - 1], posted)
    begin = np.repeat(at, posted) - index.place[entry]
    keys, first, agreeing = np.unique(np.stack([index.template[entry], begin, np.repeat(owner(at), posted)]), axis=1, return_index=True, return_counts=True)
    keys = keys[:, agreeing >= index.needed[keys[0]]]
    found = []
    for t, (name, text, weight, key) in enumerate(index.templates):
        begin, text_no = keys[1:, keys[0] == t]
        spots = begin[:, None] + np.arange(len(text))
        inside = (spots >= begins[text_no][:, None]) & (spots < (begins + w.counts)[text_no][:, None])
        same = inside & (row[spots] == text)
        score = (same * weight).sum(1) / weight.sum()
        good = (score >= LEAST_SCORE) & same[:, key].all(1)
        found += [(int(d), int(b - begins[d]), name, float(min(1.0, s))) for d, b, s in zip(text_no[good], begin[good], score[good])]
    found.sort()
    notices = pa.StructArray.from_arrays([pa.array([x[2] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int32()),
                                          pa.array([x[3] for x in found], pa.float64())], ["label", "start", "score"])
    return [pa.array(w.counts.astype(np.int64)), lists(np.bincount(by, minlength=n), phrases),
            lists(np.bincount(np.array([x[0] for x in found], np.int64), minlength=n), notices)]


def license_notices(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns (all by default) with `n_words`, `phrases` and `notices`.

    `phrases` are the places where a licence's name stands; `notices` are places that repeat a
    usual notice, with the part of it that agrees. Places count words from 0; a notice whose first
    words are missing may begin before the text. NULL and empty texts have no words. Repeated
    documents are each searched. Columns with the result's names are replaced.
    """
    known = vocabulary()
    index = build_index(known, document_counts(docs, text_column, known))
    return annotate(docs, text_column, docs.columns if keep is None else keep, RESULT, lambda texts: find_notices(texts, index))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: named licences with their places, all licences found, and the best notice's score."""
    found = license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    named, noticed = F.col("phrases.label"), F.col("notices.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").cast("long").alias("first_word"),
                        F.array_max("phrases.start").cast("long").alias("last_word"), joined(named).alias("base_labels"),
                        joined(F.concat(named, noticed)).alias("labels"), F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"), "notices")
