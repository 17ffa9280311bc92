"""Exact copies, found by sorting the documents by their content.

Range partitions with sampled boundaries put the documents in the order of their bytes, so that equal
texts lie side by side, however many there are: a group of copies may go on over several partitions.
Each text is compared in full with its neighbour. Where a group is cut, by a partition's end or by its
size, the cuts leave one copy of the text behind, and equal ones join the pieces up again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.arrow import annotate, text_buffers
from strata.llm.words import LOWER
from strata.session import workspace

#: Bytes that range boundaries compare. They are sampled by Spark's driver, so whole texts would be too much.
HEAD = 64
#: Rows and bytes of a group of copies that a task holds at once.
PIECE_ROWS = 50_000
PIECE_BYTES = 64_000_000


def _normalised(texts: pa.Array) -> list[pa.Array]:
    """Each text with A-Z in lower case, its first bytes and its SHA-256."""
    data, offsets = text_buffers(texts)
    data = LOWER[data]
    content = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    rows = [memoryview(data)[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return [content, pa.array([bytes(r[:HEAD]) for r in rows], pa.binary()), pa.array([hashlib.sha256(r).digest() for r in rows], pa.binary())]


def _same_as_before(content: pa.Array, digest: pa.Array, last: tuple[str, bytes] | None) -> np.ndarray:
    """Whether each text equals the one before it; `last` is the one before the first."""
    marks = np.frombuffer(b"".join(digest.to_pylist()), "V32")
    same = np.zeros(len(marks), bool)
    same[1:] = marks[1:] == marks[:-1]
    for i in np.flatnonzero(same).tolist():
        same[i] = content[i].as_buffer().equals(content[i - 1].as_buffer())
    same[0] = last is not None and last == (content[0].as_py(), digest[0].as_py())
    return same


def _groups(batches: Iterator[pa.RecordBatch], piece_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows of one sorted partition with the first id and the size of their run of equal texts.

    The first and the last run, and parts of a very long one, are pieces: numbered in sorting order, with the text on their first row.
    """
    names = ["row", "keep_id", "group_size", "is_first", "piece", "content"]
    number = TaskContext.get().partitionId() << 32
    held: list[pa.StructArray] = []   # rows of the open run, all equal to `last`
    last, opening = None, True

    def emit(rows: pa.StructArray, starts: np.ndarray, sizes: np.ndarray, piece: int | None, content: str | None) -> pa.RecordBatch:
        at = pa.array(np.repeat(starts, sizes))
        first = np.zeros(len(rows), bool)
        first[starts] = True
        return pa.RecordBatch.from_arrays([rows, rows.field("id").take(at), pa.array(np.repeat(sizes, sizes)), pa.array(first),
                                           pa.array([piece] * len(rows), pa.int64()), pa.array([content, *[None] * (len(rows) - 1)], pa.string())], names)

    def close(is_piece: bool) -> Iterator[pa.RecordBatch]:
        nonlocal number
        rows = pa.concat_arrays(held)
        yield emit(rows, np.array([0]), np.array([len(rows)]), number if is_piece else None, last[0] if is_piece else None)
        number += 1
        held.clear()

    for batch in batches:
        if not len(batch):
            continue
        rows, content, digest = batch.column(0), batch.column(1), batch.column(2)
        starts = np.flatnonzero(~_same_as_before(content, digest, last))
        to = int(starts[0]) if len(starts) else len(rows)
        if to:
            held.append(rows.slice(0, to))
        if len(starts):
            if held:
                yield from close(opening)
                opening = False
            ends = np.append(starts[1:], len(rows))
            if opening and len(starts) > 1:
                last = (content[0].as_py(), b"")
                held.append(rows.slice(0, int(ends[0])))
                yield from close(True)
                opening, starts, ends = False, starts[1:], ends[1:]
            whole = rows.slice(int(starts[0]), int(starts[-1] - starts[0]))
            if len(whole):
                yield emit(whole, starts[:-1] - starts[0], ends[:-1] - starts[:-1], None, None)
            held.append(rows.slice(int(starts[-1])))
        last = (content[-1].as_py(), digest[-1].as_py())
        if sum(map(len, held)) >= piece_rows or sum(h.nbytes for h in held) >= PIECE_BYTES:
            yield from close(True)
            opening = True   # what follows may belong to the same run
    if held:
        yield from close(True)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", largest: bool = False, carry: list[str] | None = None,
                 piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Every row's `id`, `keep_id`, `group_size`, `kept` and `text_sha256`, and its `carry` columns in the struct `document`.

    Texts are equal if they are identical once A-Z are lower case; NULL counts as empty, and empty texts are
    copies of each other. Of equal texts the row with the smallest id stays, or the one with the `largest`;
    a row without an id stays only if none has one, and of rows that share the id one stays. `text_sha256`
    belongs to the lower-cased text. An empty table gives no rows.
    Groups are held in pieces of `piece_rows` rows or a little more. Other columns of `docs` may have any name.
    """
    spark = docs.sparkSession
    column = lambda name: F.col(f"`{name}`")
    document = F.struct(F.lit(0).alias("_"), *[column(c) for c in carry or []])
    described = annotate(docs.select(F.struct(column(id_column).alias("id"), document.alias("document")).alias("row"), column(text_column).alias("text")),
                         "text", ["row"], "content string, head binary, digest binary", _normalised)
    by_id = F.col("row.id").desc_nulls_last() if largest else F.col("row.id").asc_nulls_last()
    ordered = (described.repartitionByRange("head", "digest", by_id).sortWithinPartitions("head", "digest", "content", by_id)
               .select(F.struct("row.*", "digest").alias("row"), "content", "digest"))
    kind = ordered.schema["row"].dataType
    schema = StructType().add("row", kind).add("keep_id", kind["id"].dataType).add("group_size", "long").add("is_first", "boolean").add("piece", "long").add("content", "string")
    path = f"{workspace(spark, 'content_sort')}/rows"
    ordered.mapInArrow(partial(_groups, piece_rows=piece_rows), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)

    # one row per cut: few, however large the table
    cuts = (found.where("content is not null").groupBy("content")
            .agg(F.min("piece").alias("first_piece"), F.min_by("keep_id", "piece").alias("first_id"), F.sum("group_size").alias("total"), F.collect_list("piece").alias("pieces"))
            .where(F.size("pieces") > 1).select(F.explode("pieces").alias("piece"), "first_piece", "first_id", "total"))
    joined = found.join(F.broadcast(cuts), "piece", "left")
    cut = F.col("first_piece").isNotNull()
    return joined.select("row.id", F.when(cut, F.col("first_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"),
                         (F.col("is_first") & (~cut | (F.col("piece") == F.col("first_piece")))).alias("kept"), F.lower(F.hex("row.digest")).alias("text_sha256"), "row.document")


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", largest: bool = False) -> DataFrame:
    """The rows of `docs` that stay when of equal texts only one does, as `exact_copies` has it."""
    kept = exact_copies(docs, id_column, text_column, largest, carry=docs.columns).where("kept")
    return kept.select(*[F.col(f"document.`{c}`") for c in docs.columns])


def copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of exact copies that each document belongs to; the one with the largest id stays."""
    found = exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), largest=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
