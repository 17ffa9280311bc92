"""Find test-set passages in training documents with suffix arrays.

Every task builds suffix arrays over shards of its training documents and looks each
test suffix up in them by binary search. A suffix can only match if its first words are
those of some test window, so other suffixes are left out of the arrays; that changes no
result and keeps the arrays small. Documents never move between executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.arrow import annotate, lists
from strata.session import shared_root

#: Words that must agree in a row; a shorter test item has to match as a whole.
WINDOW = 10
#: Characters of test items sent to the executors at once; a larger suite takes several passes.
SUITE_CHARS = 20_000_000
RESULT = ("n_words long, spans array<struct<start:int,end:int>>, "
          "matches array<struct<item_id:string,start:int,n_words:int>>")


class Suite(NamedTuple):
    """Test windows, ready for lookups."""

    items: list
    vocabulary: np.ndarray
    openings: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    posted: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def _keys(rows: np.ndarray) -> np.ndarray:
    """Word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def build_suite(item_ids: list, texts: list, window: int = WINDOW) -> Suite:
    w = words.split(pa.array(["" if t is None else t for t in texts], pa.string()), words.ALPHANUMERIC)
    hashed = words.hashes(w, words.ALPHANUMERIC)
    vocabulary = np.unique(hashed)
    numbers = np.append(np.searchsorted(vocabulary, hashed) + 1, np.zeros(window, np.int64))
    counts = w.counts
    n_windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), n_windows)
    offset = words.ranges(np.zeros(len(counts), np.int64), n_windows)
    length = np.minimum(counts, window)[item]
    rows = numbers[(w.first[:-1][item] + offset)[:, None] + np.arange(window)]
    beyond = np.arange(window) >= length[:, None]
    low, high = np.where(beyond, 0, rows), np.where(beyond, 2**32 - 1, rows)
    distinct, first, inverse = np.unique(_keys(high), return_index=True, return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    base = len(vocabulary) + 1
    openings = np.unique(low[first, 0] * base + (low[first, 1] if window > 1 else 0))
    return Suite([None if i is None else str(i) for i in item_ids], vocabulary, openings, _keys(low)[first], distinct,
                 length[first], np.bincount(inverse, minlength=len(distinct)), item[order], offset[order])


def find_matches(texts: pa.Array, suite: Suite, window: int = WINDOW) -> list[pa.Array]:
    """Word counts, stretches of words that test windows cover, and each item's longest verbatim match."""
    w = words.split(texts, words.ALPHANUMERIC)
    n_texts = len(texts)
    # the texts' word numbers in one row, 0 for words that no test item has and after each text
    numbers = np.zeros(len(w.starts) + n_texts + window, np.int64)
    text = w.text
    numbers[np.arange(len(text)) + text] = words.find(suite.vocabulary, words.hashes(w, words.ALPHANUMERIC)) + 1
    at = np.flatnonzero(numbers)
    base = len(suite.vocabulary) + 1
    opens = words.find(suite.openings, numbers[at] * base + numbers[at + 1]) >= 0
    single = suite.length == 1
    if single.any():
        opens |= np.isin(numbers[at], np.frombuffer(suite.low[single].astype(f"S{4 * window}").tobytes(), ">u4")[::window])
    at = at[opens]
    # the suffix array, and the range of suffixes that begin with each test window
    keys = _keys(numbers[at[:, None] + np.arange(window)])
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    from_, to = np.searchsorted(keys, suite.low, "left"), np.searchsorted(keys, suite.high, "right")
    found = np.maximum(to - from_, 0)
    which = np.repeat(np.arange(len(found)), found)
    place = at[words.ranges(from_, found)]

    size = len(numbers) + 1
    covered = np.cumsum(np.bincount(place, minlength=size) - np.bincount(place + suite.length[which], minlength=size)) > 0
    change = np.flatnonzero(np.diff(covered, prepend=False))
    start, end = change[::2], change[1::2]
    begins = w.first[:-1] + np.arange(n_texts)  # where each text begins in the row
    owner = np.searchsorted(begins, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - begins[owner]).astype(np.int32)) for x in (start, end)], ["start", "end"])

    # consecutive windows of one item that match at consecutive places are one longer match
    posted = suite.posted[which]
    entry = words.ranges((np.cumsum(suite.posted) - suite.posted)[which], posted)
    item, offset, place, length = suite.item[entry], suite.offset[entry], np.repeat(place, posted), np.repeat(suite.length[which], posted)
    order = np.lexsort((place, place - offset, item))
    item, offset, place, length = item[order], offset[order], place[order], length[order]
    new = np.ones(len(item), bool)
    new[1:] = (np.diff(item) != 0) | (np.diff(place - offset) != 0) | (np.diff(place) != 1)
    head = np.flatnonzero(new)
    item, place = item[head], place[head]
    length = length[head] + np.diff(np.append(head, len(new))) - 1
    owner_of_match = np.searchsorted(begins, place, "right") - 1
    order = np.lexsort((place, -length, item, owner_of_match))
    item, place, length, by = item[order], place[order], length[order], owner_of_match[order]
    best = np.ones(len(item), bool)
    best[1:] = (np.diff(item) != 0) | (np.diff(by) != 0)
    item, place, length, by = item[best], place[best], length[best], by[best]
    matches = pa.StructArray.from_arrays(
        [pa.array([suite.items[i] for i in item], pa.string()), pa.array((place - begins[by]).astype(np.int32)),
         pa.array(length.astype(np.int32))], ["item_id", "start", "n_words"])
    return [pa.array(w.counts.astype(np.int64)), lists(np.bincount(owner, minlength=n_texts), spans),
            lists(np.bincount(by, minlength=n_texts), matches)]


_MERGED_SPANS = """aggregate(array_sort(concat(earlier.spans, spans)), cast(array() as array<struct<start:int,end:int>>),
  (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).end,
    concat(slice(done, 1, size(done) - 1),
           array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
    concat(done, array(s))))"""


def verbatim_matches(docs: DataFrame, suite: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: list[str] | None = None, suite_chars: int = SUITE_CHARS) -> DataFrame:
    """Where each document repeats test items word for word.

    Returns the `keep` columns (the id alone by default) with `n_words`, `spans` (stretches of
    words, end exclusive, that belong to a matching window) and `matches` (per test item the
    longest verbatim match and its first word). `suite` has `item_id` and `text`.

    NULL and empty texts have no words and match nothing, on either side. Repeated documents and
    items are each reported. An empty suite matches nothing. A suite beyond `suite_chars` is
    split by item and searched for in several passes, each of which adds to the same rows.
    """
    size = suite.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = int(size // suite_chars) + 1
    kept = [c for c in keep or [id_column] if c not in RESULT_NAMES]
    found = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col(f"`{text_column}`").alias("text"))
    for k in range(passes):
        part = suite if passes == 1 else suite.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        rows = part.select("item_id", "text").collect()
        built = build_suite([r[0] for r in rows], [r[1] for r in rows])
        carried = ["kept", *(["text"] if k < passes - 1 else []), *(["earlier"] if k else [])]
        found = annotate(found, "text", carried, RESULT, lambda texts, s=built: find_matches(texts, s))
        if k:
            found = found.withColumn("spans", F.expr(_MERGED_SPANS)).withColumn("matches", F.concat("earlier.matches", "matches"))
        if k < passes - 1:
            # written down, so that an executor holds one part of the suite at a time
            shared_root(docs.sparkSession)
            found = found.select("kept", "text", F.struct("spans", "matches").alias("earlier")).checkpoint()
    return found.select(*[F.col(f"kept.`{c}`") for c in kept], *RESULT_NAMES)


RESULT_NAMES = ["n_words", "spans", "matches"]


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat benchmark items, and a digest of those items' ids."""
    found = verbatim_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
                        "spans", "matches")
