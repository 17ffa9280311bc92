"""Judge text quality by rules that vote, weighted by how reliable each one proves to be.

Each rule votes good or bad or abstains. Expectation-maximisation over the vote patterns of the
whole corpus estimates how often each rule is right, and every document gets the probability
that it is good, instead of having to pass every rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.arrow import annotate, text_buffers
from strata.session import shared_root

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_short_words long, n_ends long"
REPEAT_WINDOW = 5
#: Most characters of a short word; languages written with spaces have many of them between longer words.
SHORT_WORD = 3
GOOD, BAD, ABSTAIN = 1, 2, 0


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def measure(texts: pa.Array) -> list[pa.Array]:
    """The columns of MEASURES for each text."""
    data, offsets = text_buffers(texts)
    n = len(texts)
    salt = words.mix(np.arange(1, n + 1).astype(np.uint64))  # keeps texts apart where all are sorted together

    def count(member: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(member))[offsets])

    w = words.split(texts, words.NOT_SPACE, lower=False)
    hashed = words.hashes(w, words.NOT_SPACE)
    character = (data & 0xC0) != 0x80
    before = np.append(0, np.cumsum(character))
    short = (before[w.ends] - before[w.starts] <= SHORT_WORD) & words.ALPHANUMERIC[words.LOWER[w.data[w.starts]]]
    ends = np.isin(w.data[w.ends - 1], list(b".!?"))

    starts = np.flatnonzero(w.text[REPEAT_WINDOW - 1:] == w.text[:len(w.text) - REPEAT_WINDOW + 1]) if len(hashed) >= REPEAT_WINDOW else np.zeros(0, int)
    window = salt[w.text[starts]]
    for k in range(REPEAT_WINDOW):
        window = words.mix(window + hashed[starts + k])
    twice = starts[_repeated(window)]
    covered = np.cumsum(np.bincount(twice, minlength=len(hashed) + REPEAT_WINDOW) - np.bincount(twice + REPEAT_WINDOW, minlength=len(hashed) + REPEAT_WINDOW)) > 0

    lines = words.split(texts, words.NOT_NEWLINE, lower=False)
    with_word = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
    line, owner = words.hashes(lines, words.NOT_NEWLINE)[with_word], lines.text[with_word]
    order = np.argsort(words.mix(line + salt[owner]))
    line, owner = line[order], owner[order]
    again = owner[1:][(line[1:] == line[:-1]) & (owner[1:] == owner[:-1])]

    per_text = lambda member: np.bincount(w.text[member], minlength=n)
    columns = [w.counts, count(words.NOT_SPACE[data] & character), count(np.isin(data, list(b"#*$%&|<>"))), np.bincount(again, minlength=n),
               per_text(covered[:len(hashed)]), np.bincount(owner, minlength=n),
               pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False), per_text(short), per_text(ends)]
    return [pa.array(c.astype(np.int64)) for c in columns]


def votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 good, 2 bad, 0 abstains.

    Most rules know only signs of bad text; that a text has none of them is no praise. Short words
    and sentences speak for a text in any language that puts spaces between words.
    """
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))

    def rule(bad: Column, good: Column | None = None) -> Column:
        return F.when(bad, BAD).when(F.lit(False) if good is None else good, GOOD).otherwise(ABSTAIN)

    return {
        "symbols": rule(per_word("n_symbols") > 0.1),
        "duplicate_lines": rule((F.col("n_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))),
        "repeated_words": rule(per_word("n_repeat_words") > 0.2),
        "word_length": rule(~per_word("word_chars").between(2.5, 12)),
        "capitals": rule((F.col("word_chars") >= 25) & (F.col("n_upper") > 0.35 * F.col("word_chars"))),
        "short_words": rule((F.col("n_words") >= 30) & (per_word("n_short_words") < 0.04), per_word("n_short_words").between(0.12, 0.65)),
        "sentences": rule(per_word("n_ends") > 0.5, per_word("n_ends").between(0.02, 0.34)),
    }


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    Rules are taken to err independently. Each one's votes among good and among bad documents are
    estimated together with the share of good ones. A rule that abstains says nothing about the
    document, so text that some rules can't read is judged by the others. At first a document counts as good unless a
    rule votes against it, and rules are slightly held to be more often right than wrong.
    """
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)
    onehot = np.stack([patterns == v for v in (ABSTAIN, GOOD, BAD)], 2).astype(float)
    believed = counts.sum() / 100
    for _ in range(steps):
        weight = np.stack([counts * good, counts * (1 - good)], 1)
        seen = np.einsum("pc,prv->crv", weight, onehot)
        seen += believed * np.array([[[1.0, 1.5, 0.5]], [[1.0, 0.5, 1.5]]]) / 30
        share = (weight.sum(0) + 1) / (weight.sum() + 2)
        weighed = np.log(seen / seen.sum(2, keepdims=True))
        weighed[:, :, ABSTAIN] = 0
        odds = np.log(share) + np.einsum("prv,crv->pc", onehot, weighed)
        new = 1 / (1 + np.exp(np.clip(odds[:, 1] - odds[:, 0], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def quality(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns (all by default), the measures, each rule's vote and `p_good`.

    All documents take part in the estimate, which sees only how often each of the at most
    3^rules patterns of votes occurs. NULL and empty texts have no words and are measured as such;
    repeated documents count each time; an empty table gives no rows. Columns with the names of
    measures, votes or `p_good` are replaced.
    """
    spark = docs.sparkSession
    shared_root(spark)
    rules = votes()
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {"p_good", "votes"}]
    measured = annotate(docs, text_column, kept, MEASURES, measure).withColumn("votes", F.array(*rules.values())).checkpoint()
    counted = measured.groupBy("votes").count().collect()
    good = fit_votes(np.array([r["votes"] for r in counted]).reshape(-1, len(rules)), np.array([r["count"] for r in counted], float)) if counted else []
    judged = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(counted, good)], "votes array<int>, p_good double")
    named = F.struct(*[F.col("votes")[i].alias(n) for i, n in enumerate(rules)])
    return measured.join(F.broadcast(judged), "votes").withColumn("votes", named)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the plain limits, and whether it is kept."""
    found = quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep=["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good", "votes")
