"""Run a vectorised function over a text column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.shipping import ship_code

#: Bytes of text handled at once; numpy work arrays take about 40 times as much.
SLICE_BYTES = 2_000_000


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them (one more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most `limit` bytes; a longer text stands alone."""
    offsets, start = text_buffers(texts)[1], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def annotate(docs: DataFrame, text: str, keep: list[str], result: str,
             compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The `keep` columns of every row plus the columns named in the DDL `result`.

    `compute` gets texts (NULL reads as empty) and returns one Arrow array per result
    column. A kept column of the same name gives way to the result. Rows stay in their
    partition, so nothing is shuffled and a lost executor repeats only its own tasks.
    """
    ship_code(docs.sparkSession)
    fields = StructType.fromDDL(result)
    keep = [c for c in keep if c not in fields.names]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("kept"),
                         F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, texts = batch.column(0), pc.cast(batch.column(1), pa.string())
            for start, stop in slices(texts):
                columns = compute(texts.slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([kept.slice(start, stop - start), *columns], ["kept", *fields.names])

    schema = StructType([packed.schema["kept"], *fields.fields])
    return packed.mapInArrow(run, schema).select(*[F.col(f"kept.`{c}`") for c in keep], *fields.names)


def lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Deal consecutive values out to rows that take `counts` of them each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
