"""Encode and decode text with a word-based BPE vocabulary through a compiled lexicon.

The corpus' most frequent words are merged once and compiled into a minimal acyclic transducer:
an automaton in which words share beginnings and endings, and whose edge outputs add up to a
word's number, under which its ids are stored. Executors memory-map the file, so all workers of
a machine share one copy. Words outside the lexicon are merged exactly, once per worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from strata.llm import words
from strata.llm.arrow import annotate, slices
from strata.llm.pieces import PieceIds, hash_pieces, split_without_spaces
from strata.llm.shipping import ship_code, write_file
from strata.session import workspace

#: Words compiled into the lexicon, the most frequent ones of the corpus.
LEXICON_WORDS = 100_000
WORD_END = "</w>"


class Vocabulary:
    """Merges, ids and tokens of a tokenizer definition with word ends."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        model = read["model"]
        self.ids = model["vocab"]
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        # bytes are spelt as printable characters: themselves, or the next free ones from 256 on
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        self.letter = [chr(b if b in printable else next(others)) for b in range(256)]
        self.known = PieceIds()

    def merge(self, piece: bytes) -> list[int]:
        """Join the best-ranked neighbours until no merge applies."""
        parts = [self.letter[b] for b in piece]
        parts[-1] += WORD_END
        rank, never = self.rank, len(self.rank)
        while len(parts) > 1:
            ranks = [rank.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            pair, joined, i = parts[ranks.index(best):][:2], [], 0
            while i < len(parts):
                if parts[i:i + 2] == pair:
                    joined.append(pair[0] + pair[1])
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            parts = joined
        return [self.ids[p] for p in parts]


_vocabulary = cache(Vocabulary)


_library = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


@cache
def _newer_letters() -> frozenset[str]:
    """Letters, marks and unknown characters that came after Unicode 3.2, on which tables of different age disagree."""
    newer = (chr(c) for c in range(0x40000) if unicodedata.ucd_3_2_0.category(chr(c)) == "Cn")
    return frozenset(c for c in newer if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Cn")


def _normal(text: str) -> str:
    if text.isascii():
        return text.lower()
    if not _newer_letters().isdisjoint(text):
        return _library.normalize_str(text)   # much slower
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def normalise(texts: list[str]) -> pa.Array:
    """Composed characters in lower case, as the tokenizers library has them; every character by itself, so a final sigma is like any other."""
    return pa.array([_normal(t) for t in texts], pa.string())


class Lexicon(NamedTuple):
    """The transducer in arrays: a state's edge for a byte stands at slot `base[state] + byte`."""

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    output: np.ndarray
    final: np.ndarray
    first_id: np.ndarray
    ids: np.ndarray

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's number in byte order, or -1; all words take a step at a time."""
        found = np.full(len(starts), -1)
        live, at, state, total = np.arange(len(starts)), starts.copy(), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        ends = ends.copy()
        while len(live):
            slot = self.base[state] + data[at]
            go = self.owner[slot] == state
            live, slot, at, ends, total = live[go], slot[go], at[go] + 1, ends[go], total[go]
            state = self.target[slot]
            total = total + self.output[slot]
            over = at == ends
            done = over & self.final[state]
            found[live[done]] = total[done]
            more = ~over
            live, at, ends, state, total = live[more], at[more], ends[more], state[more], total[more]
        return found


def compile_lexicon(entries: list[bytes], ids: list[list[int]]) -> Lexicon:
    """Build the smallest automaton for sorted, distinct words, keeping one copy of equal endings."""
    states: dict[tuple, int] = {}
    kept: list[tuple] = []

    def freeze(node: list) -> int:
        """node: whether a word ends here, then its edges as [byte, target]."""
        key = (node[0], *map(tuple, node[1]))
        if key not in states:
            states[key] = len(kept)
            kept.append(key)
        return states[key]

    path, previous = [[False, []]], b""
    for word in [*entries, b""]:
        same = len(os.path.commonprefix([word, previous]))
        while len(path) > same + 1:
            done = freeze(path.pop())
            path[-1][1][-1][1] = done
        for byte in word[same:]:
            path[-1][1].append([byte, -1])
            path.append([False, []])
        if word:
            path[-1][0] = True
        previous = word
    root = freeze(path[0])

    below = np.zeros(len(kept), np.int64)  # words that end in or after a state; targets come first
    for i, (end, *edges) in enumerate(kept):
        below[i] = end + sum(below[t] for _, t in edges)
    number = np.arange(len(kept))  # the start state is number 0
    number[root], number[0] = 0, root
    used, base = bytearray(512 + 2 * sum(len(s) for s in kept)), np.zeros(len(kept), np.int64)
    owner = np.full(len(used) + 512, -1, np.int32)
    target, output = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
    tried: dict[int, int] = {}  # by number of edges, where the search for free slots goes on
    for i in sorted(range(len(kept)), key=lambda i: -len(kept[i])):
        end, *edges = kept[i]
        if not edges:
            continue
        slot = used.find(0, tried.get(len(edges), 256))
        while any(used[slot - edges[0][0] + b] for b, _ in edges):
            slot = used.find(0, slot + 1)
            if slot + 256 > len(used) or slot < 0:
                raise RuntimeError("the lexicon's table is too small")
        tried[len(edges)] = slot
        base[number[i]] = slot - edges[0][0]
        skipped = int(end)
        for byte, to in edges:
            at = slot - edges[0][0] + byte
            used[at], owner[at], target[at], output[at] = 1, number[i], number[to], skipped
            skipped += int(below[to])
    final = np.zeros(len(kept), bool)
    final[number] = [s[0] for s in kept]
    return Lexicon(base, owner, target, output, final, np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int64),
                   np.array([i for x in ids for i in x], np.int32))


def count_words(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each piece of text between white space, numbers and signs occurs: `word`, `n`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            for start, stop in slices(texts, 8_000_000):
                data, starts, ends, _ = split_without_spaces(normalise(texts.slice(start, stop - start).to_pylist()))
                _, at, n = np.unique(hash_pieces(data, starts, ends), return_index=True, return_counts=True)
                often = n > 1
                at, n = at[often], n[often]
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()),
                                                  pa.array(n.astype(np.int64))], ["word", "n"])

    ship_code(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, definition: str, text_column: str = "text", size: int = LEXICON_WORDS) -> Lexicon:
    """Compile the corpus' `size` most frequent words; which words it holds changes speed, never ids."""
    top = count_words(docs, text_column).orderBy(F.desc("n"), "word").limit(size).collect()
    entries = sorted(bytes(r["word"]) for r in top)
    vocabulary = _vocabulary(definition)
    return compile_lexicon(entries, [vocabulary.merge(w) for w in entries])


def share(spark: SparkSession, lexicon: Lexicon) -> list[str]:
    """Hand the lexicon's arrays to every executor, also later ones, as files; returns the file names."""
    folder = workspace(spark, "lexicon")
    names = []
    for field, array in lexicon._asdict().items():
        content = BytesIO()
        np.save(content, array)
        names.append(f"{folder.rsplit('/', 1)[-1]}-{field}.npy")
        write_file(spark, f"{folder}/{names[-1]}", content.getvalue())
        spark.sparkContext.addFile(f"{folder}/{names[-1]}")
    return names


@cache
def _mapped(names: tuple[str, ...]) -> Lexicon:
    return Lexicon(*[np.load(SparkFiles.get(n), mmap_mode="r") for n in names])


def encode(texts: list[str], lexicon: Lexicon, definition: str) -> list[np.ndarray]:
    """The ids of each text."""
    vocabulary = _vocabulary(definition)
    if vocabulary.special and any(s in t for t in texts for s in vocabulary.special):
        return [_encode_marked(t, lexicon, vocabulary) for t in texts]
    return _encode_plain(texts, lexicon, vocabulary)


def _encode_marked(text: str, lexicon: Lexicon, vocabulary: Vocabulary) -> np.ndarray:
    """Special tokens spelt out in a text have their own ids and cut it."""
    parts = re.split("(" + "|".join(map(re.escape, vocabulary.special)) + ")", text)
    plain = _encode_plain(parts[::2], lexicon, vocabulary)
    marks = [np.array([vocabulary.special[p]], np.int32) for p in parts[1::2]]
    return np.concatenate([x for pair in zip(plain, [*marks, np.zeros(0, np.int32)]) for x in pair])


def _encode_plain(texts: list[str], lexicon: Lexicon, vocabulary: Vocabulary) -> list[np.ndarray]:
    data, starts, ends, first = split_without_spaces(normalise(texts))
    number = lexicon.numbers(data, starts, ends)
    begin, length = lexicon.first_id[number], lexicon.first_id[number + 1] - lexicon.first_id[number]
    unseen = np.flatnonzero(number < 0)

    def merge(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        ids = [vocabulary.merge(whole[a:b]) for a, b in zip(starts[unseen[at]].tolist(), ends[unseen[at]].tolist())]
        return np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], np.int32)

    known = vocabulary.known
    own_begin, own_length = known.lookup(hash_pieces(data, starts, ends)[unseen], merge)
    begin[unseen], length[unseen] = own_begin, own_length
    ends_at = np.cumsum(length)
    ids = np.empty(int(ends_at[-1]) if len(ends_at) else 0, np.int32)
    from_own = np.repeat(number < 0, length)
    place = words.ranges(begin, length)
    ids[from_own] = known.ids[place[from_own]]
    ids[~from_own] = lexicon.ids[place[~from_own]]
    bounds = np.append(0, ends_at)[first]
    return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def decode(ids: np.ndarray, definition: str) -> str:
    """The tokens as the vocabulary spells them, with spaces between; unknown ids are left out."""
    tokens = _vocabulary(definition).tokens
    return " ".join([tokens[i] for i in ids.tolist() if i in tokens])


def encode_documents(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text",
                     keep: list[str] | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every document and decode the ids again.

    Returns the `keep` columns (the id alone by default) with `n_tokens`, `ids` (little-endian
    unsigned 32-bit integers, the layout of training files) and `decoded`. `definition` is the
    JSON text of a lower-casing BPE tokenizer with word ends. NULL and empty texts have no ids and
    decode to an empty text; repeated rows are encoded like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    names = tuple(share(spark, build_lexicon(docs, definition, text_column, lexicon_words)))
    sent = spark.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids = encode(texts.to_pylist(), _mapped(names), sent.value)
        return [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                pa.array([decode(x, sent.value) for x in ids], pa.string())]

    return annotate(docs, text_column, keep or [id_column], "n_tokens long, ids binary, decoded string", compute)


def word_definition() -> str:
    """The word-based tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    found = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_definition())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
