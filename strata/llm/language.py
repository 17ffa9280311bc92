"""Identify each document's language from its text, what it declares, and where it comes from.

Three kinds of evidence are multiplied as Bayes' rule asks: how likely the text's letter triples
are in each language, whether the document declares that language, and how common the language is
at its origin. Origins form levels, such as address suffix, domain and host; a level with few
documents leans on the level above.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import annotate, slices, text_buffers
from strata.llm.shipping import ship_code
from strata.llm.words import LOWER
from strata.session import shared_root

#: Letter triples are counted in this many groups.
GROUPS = 1 << 14
#: Documents of each label that the text model is fitted on, at most about.
SAMPLE_DOCS = 20_000
#: Neighbouring triples overlap, so each one counts as this part of an observation.
TRIPLE_WEIGHT = 0.3
#: How often a declared language is the right one.
DECLARED_RIGHT = 0.9
#: A level's own documents weigh as much as its parent once there are this many.
PARENT_DOCS = 20.0
#: Origins up to this number are sent to all executors; more are joined by shuffling.
BROADCAST_ORIGINS = 200_000
UNKNOWN = "und"
#: Hashes of ids that decide on the sample are below this.
PICKS = 1_000_000

_LETTER = (np.arange(256) >= 0x80) | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A))
_FOLD = np.where(_LETTER[LOWER], LOWER, 0x20).astype(np.uint32)


class TextModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # by triple group and language; the last language is UNKNOWN


def triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of letter triples, where each text's begin, and how many letters each text has."""
    data, offsets = text_buffers(texts)
    n, length = len(texts), np.diff(offsets)
    padded = np.full(len(data) + n + 2, 0x20, np.uint32)  # one space between texts
    padded[np.arange(len(data)) + np.repeat(np.arange(1, n + 1), length)] = _FOLD[data]
    code = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    group = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
    letters = np.diff(np.append(0, np.cumsum(_LETTER[LOWER[data]]))[offsets])
    return group, offsets + np.arange(n + 1), letters


def fit(docs: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> TextModel:
    """Count letter triples per language over up to about `sample_docs` documents of each label, picked by a hash of the id.

    Every label has a document in the sample, however rare it is. Documents without a label or
    text are left out, and so are labels whose sampled texts have no letters: nothing could tell
    them from random strings. Without any labelled document the model knows no language.
    """
    ship_code(docs.sparkSession)
    labelled = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    pick = F.pmod(F.xxhash64(id_column), F.lit(PICKS))
    sizes = {r[0]: r[1:] for r in labelled.groupBy(label_column).agg(F.count("*"), F.min(pick)).collect()}
    languages = sorted(sizes)
    # the highest hash that is in, for each label; the lowest one always is
    last = {k: max(PICKS * sample_docs // n - 1, lowest) for k, (n, lowest) in sizes.items()}
    bounds = F.create_map(*[F.lit(x) for pair in last.items() for x in pair]) if last else F.create_map(F.lit(""), F.lit(0))
    sample = labelled.where(pick <= bounds[F.col(label_column)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * (GROUPS + 1), np.int64)  # at the end, each label's letters
        for batch in batches:
            texts, labels = batch.column(0).cast(pa.string()), np.searchsorted(languages, batch.column(1).to_pylist())
            for start, stop in slices(texts):
                group, bounds, letters = triples(texts.slice(start, stop - start))
                by = np.repeat(labels[start:stop], np.diff(bounds))
                total += np.bincount(by * GROUPS + group[:len(by)], minlength=len(total))
                np.add.at(total, len(languages) * GROUPS + labels[start:stop], letters)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["at", "n"])

    rows = sample.select(F.col(text_column).cast("string"), F.col(label_column)).mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(languages) * (GROUPS + 1))
    total[rows["at"].to_numpy(int)] = rows["n"].to_numpy(float)
    counts, letters = np.split(total, [len(languages) * GROUPS])
    counts = counts.reshape(-1, GROUPS)[letters > 0] + 0.5
    unknown = np.full((1, GROUPS), 1.0 / GROUPS)  # any triple is as likely as another
    likely = np.concatenate([counts / counts.sum(1, keepdims=True), unknown])
    return TextModel([*[x for x, known in zip(languages, letters > 0) if known], UNKNOWN], np.log(likely).T.astype(np.float32))


def score_texts(texts: pa.Array, model: TextModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language, and its number of letters."""
    group, bounds, letters = triples(texts)
    scores = np.empty((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        scores[:, k] = np.diff(np.append(0.0, np.cumsum(model.log_likelihood[group, k], dtype=np.float64))[bounds])
    return TRIPLE_WEIGHT * scores, letters


def _arrays(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))


def origin_priors(docs: DataFrame, model: TextModel, text_column: str, levels: list[str]) -> DataFrame:
    """`prior`, the log of each language's share, for every combination of the levels' values."""
    def believe(texts: pa.Array) -> list[pa.Array]:
        scores, letters = score_texts(texts, model)
        belief = np.exp(scores - scores.max(1, keepdims=True))
        return [_arrays(belief / belief.sum(1, keepdims=True) * (letters > 0)[:, None])]

    n = len(model.languages)
    origins = docs.select(text_column, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels])
    sums = lambda frame, keys: frame.groupBy(*keys).agg(F.array(*[F.sum(F.col("belief")[i]) for i in range(n)]).alias("belief"))
    finest = sums(annotate(origins, text_column, levels, "belief array<double>", believe), levels).checkpoint()
    # the whole corpus leans on equal shares, each level on the one above
    smooth = lambda own, above: F.transform(own, lambda x, i: (x + PARENT_DOCS * above[i]) / (F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + PARENT_DOCS))
    whole = sums(finest, []).select(F.coalesce("belief", F.array_repeat(F.lit(0.0), n)).alias("belief")).first()[0]
    prior = F.array(*[F.lit((x + PARENT_DOCS / n) / (sum(whole) + PARENT_DOCS)) for x in map(lambda x: x or 0.0, whole)]) if whole[0] is not None else F.array_repeat(F.lit(1.0 / n), n)
    above = None
    for k in range(1, len(levels) + 1):
        keys = levels[:k]
        level = sums(finest, keys)
        if above is None:
            above = level.select(*keys, smooth(F.col("belief"), prior).alias("prior"))
        else:
            above = level.join(above, keys[:-1]).select(*keys, smooth(F.col("belief"), F.col("prior")).alias("prior"))
    return above.withColumn("prior", F.transform("prior", lambda p: F.log(p)))


def identify(docs: DataFrame, model: TextModel, text_column: str = "text", levels: list[str] | None = None, declared: str | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns (all by default) with `language`, `p_language` and `accepted`.

    `levels` names columns with a document's origin, from broad to narrow; `declared` one with the
    language it claims (`fr` and `fr-CA` both mean `fr`). Missing evidence changes nothing. A
    document is rejected if its text has no letters, as with NULL and empty texts, or if it is
    more likely a random string than any known language; its language is then `und`. Repeated
    documents are judged alike. Columns with the result's names are replaced.
    """
    shared_root(docs.sparkSession)
    levels = levels or []
    results = ["language", "p_language", "accepted"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in results]
    own = {f"origin_{i}_of_document": c for i, c in enumerate(levels)}
    ready = docs.select("*", F.col(declared).cast("string").alias("declared_by_document") if declared else F.lit(None).cast("string").alias("declared_by_document"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for a, c in own.items()])

    def score(texts: pa.Array) -> list[pa.Array]:
        scores, letters = score_texts(texts, model)
        return [_arrays(scores), pa.array(letters > 0)]

    scored = annotate(ready, text_column, [*kept, "declared_by_document", *own], "text_scores array<double>, has_letters boolean", score)
    if levels:
        priors = origin_priors(ready, model, text_column, list(own)).withColumnRenamed("prior", "origin_prior").checkpoint()
        small = priors.count() <= BROADCAST_ORIGINS
        scored = scored.join(F.broadcast(priors) if small else priors, list(own))
    else:
        scored = scored.withColumn("origin_prior", F.array_repeat(F.lit(0.0), len(model.languages)))
    languages = F.array(*map(F.lit, model.languages))
    claim = F.lower(F.regexp_extract("declared_by_document", "^([A-Za-z]+)", 1))
    known = F.coalesce(F.array_contains(languages, claim), F.lit(False))
    wrong = np.log((1 - DECLARED_RIGHT) / max(1, len(model.languages) - 1))
    total = F.transform("text_scores", lambda s, i: s + F.col("origin_prior")[i]
                        + F.when(~known, 0.0).when(languages[i] == claim, float(np.log(DECLARED_RIGHT))).otherwise(float(wrong)))
    fused = scored.withColumn("fused_scores", total)
    best = F.array_max("fused_scores")
    mass = F.aggregate("fused_scores", F.lit(0.0), lambda a, s: a + F.exp(s - best))
    language = F.when(F.col("has_letters"), languages[(F.array_position("fused_scores", best) - 1).cast("int")]).otherwise(UNKNOWN)
    return fused.select(*kept, language.alias("language"), F.when(F.col("has_letters"), 1 / mass).alias("p_language"), (language != UNKNOWN).alias("accepted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, with its source as origin."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, fit(docs), levels=["source"], declared="lang", keep=["doc_id", "source"])


def _address(url: Column) -> dict[str, Column]:
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return {"suffix": F.element_at(F.split(host, r"\."), -1), "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), "host": host}


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page from its text, its `lang` attribute and its address.

    The text model comes from the labelled documents.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    markup = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;"
    ready = pages.select("page_id", F.regexp_replace("html", markup, " ").alias("text"),
                         F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
                         *[c.alias(n) for n, c in _address(F.col("url")).items()])
    model = fit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return identify(ready, model, levels=["suffix", "domain", "host"], declared="declared", keep=["page_id", "host", "declared"])
