"""Find credentials in text by their form and by their randomness.

Known forms are matched as they are. Beyond them, strings that could hold a key are judged by
the Shannon entropy of a window that slides over each stretch of one character class; counts are
kept from one step to the next. Strings on the allow-list, which look random but aren't secret,
are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import annotate, lists

ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")
#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs, dates, repeated groups such as placeholders, and documentation's sample keys.
ALLOWED = [r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9]{4}-[0-9]{2}-[0-9]{2}.*", r"(?P<unit>.{1,4})(?P=unit){3,}.{0,4}",
           r".*(?i:example|sample|placeholder|changeme|dummy|xxxx).*", r"[0-9_=/+-]+", r"[A-Za-z]+(?:[_/-][A-Za-z]+)*[0-9]{0,4}"]


class CharacterClass(NamedTuple):
    """Characters that keys of one alphabet use, and the entropy in bits that tells a key from words."""

    characters: re.Pattern
    window: int
    bits: float


CLASSES = [CharacterClass(re.compile(r"[0-9a-f]+|[0-9A-F]+"), 20, 3.0),
           CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.8)]


def highest_entropy(text: str, window: int) -> float:
    """The largest Shannon entropy, in bits a character, of any `window` neighbouring characters.

    With counts c the entropy is log2(window) - sum(c log2 c) / window, so each step changes two
    terms of the sum. A text shorter than the window has none.
    """
    if len(text) < window:
        return 0.0
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = 0.0
    lowest = math.inf
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        total += term[c + 1] - term[c]
        counts[new] = c + 1
        if i >= window:
            old = text[i - window]
            c = counts[old]
            total += term[c - 1] - term[c]
            counts[old] = c - 1
        if i >= window - 1:
            lowest = min(lowest, total)
    return math.log2(window) - lowest / window


def looks_random(candidate: str, allowed: re.Pattern) -> bool:
    if not re.search(r"[0-9]", candidate) or allowed.fullmatch(candidate):
        return False
    return any(highest_entropy(run, kind.window) >= kind.bits
               for kind in CLASSES for run in kind.characters.findall(candidate))


def _outside(stretches: Iterator[tuple[int, int]], spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What the spans leave of stretches of text. Both are gone through once, in order."""
    pieces, at = [], 0
    covered: list[tuple[int, int]] = []
    for start, _, end in sorted(spans):
        if covered and start <= covered[-1][1]:
            covered[-1] = (covered[-1][0], max(covered[-1][1], end))
        else:
            covered.append((start, end))
    for start, end in stretches:
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        k = at
        while k < len(covered) and covered[k][0] < end:
            if covered[k][0] > start:
                pieces.append((start, covered[k][0]))
            start, k = max(start, covered[k][1]), k + 1
        if start < end:
            pieces.append((start, end))
    return pieces


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Spans as (start, kind, end) in characters; those found by entropy don't touch the others."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    pieces = _outside((m.span() for m in CANDIDATE.finditer(text)), spans)
    return sorted(spans + [(start, 3, end) for start, end in pieces if looks_random(text[start:end], allowed)])


def secret_spans(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, allowed: list[str] | None = None) -> DataFrame:
    """The `keep` columns (all by default) and `secrets`, an array of `kind`, `start` and `end`.

    Places count characters from 0, the end exclusive. NULL and empty texts hold no secrets.
    `allowed` adds patterns of whole strings that are never reported for their entropy. A column
    that is already called `secrets` is replaced.
    """
    pattern = re.compile("|".join(f"(?:{p})" for p in [*ALLOWED, *(allowed or [])]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [find_secrets(t, pattern) for t in texts.to_pylist()]
        spans = [s for each in found for s in each]
        values = pa.StructArray.from_arrays([pa.array([KINDS[k] for _, k, _ in spans], pa.string()), pa.array([s for s, _, _ in spans], pa.int32()),
                                             pa.array([e for _, _, e in spans], pa.int32())], ["kind", "start", "end"])
        return [lists(np.array([len(x) for x in found], np.int64), values)]

    return annotate(docs, text_column, docs.columns if keep is None else keep, "secrets array<struct<kind:string,start:int,end:int>>", compute)


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each run of overlapping secrets replaced by one mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substr(text, done["end"] + 1, s["start"] - done["end"])
        fresh = F.struct(F.concat(done["text"], gap, F.lit(mark)).alias("text"), s["end"].alias("end"))
        return F.when((s["start"] >= done["end"]), fresh).otherwise(
            F.struct(done["text"].alias("text"), F.greatest(done["end"], s["end"]).alias("end")))

    return F.when(F.size(secrets) == 0, text).otherwise(
        F.aggregate(secrets, start, step, lambda done: F.concat(done["text"], F.substr(text, done["end"] + 1))))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, a digest of those, and all spans."""
    found = secret_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    n = [F.size(F.array_compact(F.transform("secrets.kind", lambda kind: F.when(kind == F.lit(k), 1)))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *n, F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("secrets")).alias("spans"))
