"""Write documents as token ids in ORC files that can be read in parallel and by document id.

Each row holds one document's ids as an integer array, which ORC stores run-length encoded.
Files hold ascending, non-overlapping ranges of document ids; row indexes and Bloom filters on
the id let a reader skip stripes. `part` and `offset` give each document's place in the corpus:
the ids in earlier parts, plus `offset`.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.arrow import slices
from strata.llm.pieces import PieceIds, hash_pieces, split_with_spaces
from strata.llm.shipping import ship_code
from strata.session import workspace


@cache
def _tokenizer(definition: str) -> tuple:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, special, PieceIds()


def encode(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and how many each text has, as the tokenizer's own `encode` gives them."""
    tokenizer, special, known = _tokenizer(definition)
    data, starts, first = split_with_spaces(texts)
    ends = np.append(starts[1:], len(data))

    def merge(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        pieces = [whole[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], np.int32)

    begin, length = known.lookup(hash_pieces(data, starts), merge)
    ids = known.ids[words.ranges(begin, length)]
    bounds = np.append(0, np.cumsum(length))[first]
    marked = [i for s in special if s.encode() in data.tobytes() for i, t in enumerate(texts) if s in t.as_py()]
    if not marked:
        return ids, np.diff(bounds)
    each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for i in marked:  # special tokens spelt out in a text cut it differently
        each[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
    return np.concatenate(each), np.array([len(x) for x in each])


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every document and write `path` as ORC, in ascending order of the id.

    `definition` is the JSON text of a tokenizer with a byte-level vocabulary. `end_id` is added
    after each document. NULL and empty texts have no other ids. Repeated ids each keep a row, in
    no fixed order; a NULL id comes first. An empty table gives files without rows. Other columns
    aren't written.
    """
    spark = docs.sparkSession
    ship_code(spark)
    sent = spark.sparkContext.broadcast(definition)
    ordered = (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.string())
            for start, stop in slices(texts):
                ids, counts = encode(texts.slice(start, stop - start), sent.value)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                bounds = np.append(0, np.cumsum(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(np.full(stop - start, part, np.int32)),
                     pa.array(offset + bounds[:-1]), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                    ["id", "part", "offset", "ids"])
                offset += int(bounds[-1])

    kind = ordered.schema["id"].dataType.simpleString()
    (ordered.mapInArrow(run, f"id {kind}, part int, offset long, ids array<int>")
     .withColumnRenamed("id", id_column)
     .write.option("orc.bloom.filter.columns", id_column).option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").option("orc.compress", "ZSTD").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with `start`, the number of ids of all documents before each one."""
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("offset") + F.size("ids")).alias("n"))  # one row per file
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("offset")).drop("part", "offset", "before")


def checksums(tokens: DataFrame, keep: list[str]) -> DataFrame:
    """`n_tokens` and `ids_crc32`, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            bounds = ids.offsets.to_numpy()
            values = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["kept", "n_tokens", "ids_crc32"])

    packed = tokens.select(F.struct(*keep).alias("kept"), "ids")
    kind = packed.schema["kept"].dataType.simpleString()
    return packed.mapInArrow(run, f"kept {kind}, n_tokens long, ids_crc32 long").select("kept.*", "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list, from the files, each document's place, size and checksum."""
    path = f"{workspace(spark, 'tokens')}/ids.orc"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition, end_id=2)
    return checksums(read_tokens(spark, path), ["doc_id", "start"]).select("doc_id", "start", "n_tokens", "ids_crc32")
