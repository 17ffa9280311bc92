"""Clean a document table for training, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, lexicon, secret_spans, similar
from strata.session import workspace

#: Documents are near-copies if so many percent of their shingles, of so many words each, are the same.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    found = language.identify(docs, language.fit(docs), levels=["source"], declared="lang")
    return found.where("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies, and every document without words."""
    return similar.first_of_each_group(docs, size=SHINGLE_WORDS, percent=SIMILAR_PERCENT)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage word for word."""
    suite = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.verbatim_matches(docs, suite, keep=docs.columns).where(F.size("spans") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the text and count its characters anew; no document is dropped."""
    found = secret_spans.secret_spans(docs)
    text = F.when(F.size("secrets") > 0, secret_spans.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return clean.select(*docs.columns)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token ids."""
    return lexicon.encode_documents(docs, lexicon.word_definition()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encode", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each is written as Parquet and read again by the next."""
    folder, docs = workspace(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
