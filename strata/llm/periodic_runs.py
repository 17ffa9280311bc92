"""Find stretches of text that repeat themselves word for word, at any period, and collapse them.

Periods are searched an octave at a time, from 2^k to 2^(k+1) - 1. A document is cut into tiles that
overlap by more than a period; long documents' tiles go to different tasks. A stretch of period q makes the
block of 2^k words at some multiple of 2^k come again q words later, so a tile looks there only, and the Z values
at the edges of such blocks (how far the text goes on equalling itself) give the exact ends within the tile.
What was found is then shuffled by document and period, where the parts from neighbouring tiles are joined.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.llm import words
from strata.llm.arrow import SLICE_BYTES, lists, slices
from strata.llm.shipping import ship_code
from strata.session import workspace

#: Words of a tile, a power of two. Tiles for long periods are larger.
TILE = 1 << 17
#: A stretch counts from so many periods on, and from so many words on.
PERIODS, WORDS = 4, 6
SEARCHED = "n_words long, spans array<struct<period: long, start: long, stop: long>>, octave int, last_octave int, tile_start long, words array<long>"


def _chunks(text: memoryview, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a long text between words; a single longer word stays whole."""
    start, held = 0, b""
    while start < len(text):
        part = held + bytes(text[start:start + limit])
        start += limit
        space = len(part) if start >= len(text) else max(part.rfind(c) for c in b" \t\n\r\v\f")
        held = part[max(space, 0):]
        if space > 0:
            yield part[:space]
    if held:
        yield held


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the first word of each text and of what follows the last."""
    if len(texts) > 1:
        found = words.split(texts, words.NOT_SPACE, lower=False)
        return words.hashes(found, words.NOT_SPACE), found.first
    parts = [words.hashes(words.split(pa.array([chunk], pa.binary()).cast(pa.string()), words.NOT_SPACE, lower=False), words.NOT_SPACE)
             for chunk in _chunks(memoryview(texts[0].as_buffer()))]
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.array([0, sum(map(len, parts))])


def repeats(hashes: np.ndarray, octave: int, last_octave: int, is_part: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest ranges of words that equal the words `period` later, as arrays of period, start and stop.

    Ranges too short for a stretch are left out, except at the ends if the words are only part of a text.
    """
    n, levels, found = len(hashes), [hashes], []
    for k in range(last_octave + 1):
        size = 1 << k
        if n < max(PERIODS * size, WORDS):
            break
        if k:   # hashes of blocks twice as long
            half = levels[-1]
            levels.append(words.mix(half[:-size // 2] * np.uint64(0x9E3779B97F4A7C15) + half[size // 2:]))
        if k < octave:
            continue
        rows = np.append(levels[k], np.zeros(-len(levels[k]) % size, np.uint64)).reshape(-1, size)
        again = np.flatnonzero(rows[1:] == rows[:-1, :1])
        if not len(again):
            continue
        start, period = again // size * size, size + again % size
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        new = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (start[1:] != start[:-1] + size)))
        stop, start, period = start[np.append(new[1:], len(start)) - 1] + size, start[new], period[new]
        needed = np.maximum(PERIODS * period, WORDS) - period
        if not is_part:
            far = stop - start + 2 * size > needed
            start, stop, period, needed = start[far], stop[far], period[far], needed[far]
        for i in range(k - 1, -1, -1):   # the Z values at both edges, by ever shorter blocks
            step, block = 1 << i, levels[i]
            here = np.minimum(stop, n - period - step)
            stop = stop + step * ((here == stop) & (block[here] == block[here + period]))
            here = np.maximum(start - step, 0)
            start = start - step * ((start >= step) & (block[here] == block[here + period]))
        long = stop - start >= needed
        if is_part:
            long |= (start == 0) | (stop + period == n)
        found.append((period[long], start[long], stop[long]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _shortest(period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Of stretches over the same words, those with the smallest period, by their start."""
    end = stop + period
    order = np.lexsort((period, end, start))
    start, end = start[order], end[order]
    return order[np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))] if len(order) else order


def _octaves(n: int) -> int:
    """The last octave with a period that n words can hold often enough."""
    return max(n // PERIODS, 1).bit_length() - 1


def _tiles(hashes: np.ndarray, tile: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """First and last octave, start and words of each tile: one size for all short periods, then one for each octave."""
    octave, last = 0, tile.bit_length() - 4
    while octave <= _octaves(len(hashes)):
        overlap, start = 4 << last, 0
        while start == 0 or start + overlap < len(hashes):
            yield octave, last, start, hashes[start:start + 2 * overlap]
            start += overlap
        octave, last = last + 1, last + 1


def _search(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    """Search short documents, and cut long ones into tiles, which follow as rows of their own."""
    names = ["number", "document", "text", "n_words", "spans", "octave", "last_octave", "tile_start", "words"]
    nothing = lambda n, kind: pa.nulls(n, kind)
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            hashes, first = _word_hashes(part.column("text"))
            counts = np.diff(first)
            own = np.repeat(np.arange(len(counts)), counts)
            is_long = counts > tile
            short = ~is_long[own]
            if is_long.all():
                period = start = stop = owner = np.zeros(0, np.int64)
            else:   # words of different documents never equal each other
                place = np.flatnonzero(short)
                period, start, stop = repeats(words.mix(hashes[short] + own[short].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), 0, _octaves(int(counts[~is_long].max())))
                best = _shortest(period, start, stop)
                period, start, stop = period[best], place[start[best]], place[stop[best] - 1] + 1
                owner = own[start]
            spans = pa.StructArray.from_arrays([pa.array(c) for c in (period, start - first[owner], stop - first[owner])], ["period", "start", "stop"])
            n, item = len(part), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("number"), part.column("document"), part.column("text"), pa.array(counts), lists(np.bincount(owner, minlength=n), spans),
                                              pa.array(np.where(is_long, 0, -1).astype(np.int32)), *[nothing(n, t) for t in (pa.int32(), pa.int64(), item)]], names)
            for i in np.flatnonzero(is_long).tolist():
                for octave, last, at, cut in _tiles(hashes[first[i]:first[i + 1]], tile):
                    yield pa.RecordBatch.from_arrays([part.column("number").slice(i, 1), nothing(1, part.column("document").type), nothing(1, pa.string()), nothing(1, pa.int64()), nothing(1, pa.list_(spans.type)),
                                                      pa.array([octave], pa.int32()), pa.array([last], pa.int32()), pa.array([at]), lists(np.array([len(cut)]), pa.array(cut.view(np.int64)))], names)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            number, octave, last, at = (batch.column(c)[i].as_py() for c in range(4))
            period, start, stop = repeats(batch.column(4)[i].values.to_numpy().view(np.uint64), octave, last, is_part=True)
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(period), pa.int64()), *[pa.array(c) for c in (period, start + at, stop + at)]], ["number", "period", "start", "stop"])


def periodic_runs(docs: DataFrame, text_column: str = "text", carry: list[str] | None = None, tile: int = TILE) -> DataFrame:
    """Every document's `text`, `n_words` and `runs`, and its `carry` columns in the struct `document`.

    A run is a longest stretch of words in which words `period` apart are the same, of at least four periods
    and six words; `period` is its smallest. `runs` holds `start`, `length` and `period`, counted in words
    from 0, by start and then period. Words stand between spaces, tabs and line ends, and are compared as they are, by 64-bit hashes.
    NULL and empty texts have no words. Repeated rows are searched each by itself, and an empty table
    gives no rows. Documents of more than `tile` words are searched by several tasks. Other columns of `docs` may have any name.
    """
    spark = docs.sparkSession
    ship_code(spark)
    document = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in carry or []])
    rows = docs.select(F.monotonically_increasing_id().alias("number"), document.alias("document"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    schema = StructType([*[StructField(f.name, f.dataType) for f in rows.schema], *StructType.fromDDL(SEARCHED).fields])
    path = f"{workspace(spark, 'periodic_runs')}/searched"
    rows.mapInArrow(partial(_search, tile=tile), schema).write.parquet(path, compression="zstd")
    searched = spark.read.schema(schema).parquet(path)

    tiles = searched.where("words is not null").select("number", "octave", "last_octave", "tile_start", "words")
    parts = tiles.repartition("number", "octave", "tile_start").mapInArrow(_solve, "number long, period long, start long, stop long")
    found = searched.where("n_words is not null")
    spans = found.where(F.size("spans") > 0).select("number", F.inline("spans")).unionByName(parts)
    # ranges that overlap or touch are one
    before = Window.partitionBy("number", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("number", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    stitched = (spans.withColumn("is_new", F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True)).cast("int"))
                .withColumn("run", F.sum("is_new").over(so_far)).groupBy("number", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length")))
    runs = (stitched.where(F.col("length") >= F.greatest(F.col("period") * PERIODS, F.lit(WORDS)))
            .groupBy("number", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("number").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    runs = runs.select("number", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))

    # documents without a trace of a run don't take part in the join
    suspect = (F.size("spans") > 0) | (F.col("octave") == 0)
    none = F.array().cast(runs.schema["runs"].dataType)
    columns = ["document", "text", "n_words"]
    return (found.where(~suspect).select(*columns, none.alias("runs"))
            .unionByName(found.where(suspect).join(runs, "number", "left").select(*columns, F.coalesce("runs", none).alias("runs"))))


def _collapse(text: str, runs: list[dict]) -> str:
    """The words but those that only repeat a run's first period, joined by single spaces."""
    changes = deque(sorted([(r["start"] + r["period"], 1) for r in runs] + [(r["start"] + r["length"], -1) for r in runs]))
    at, repeated, out = 0, 0, []
    for chunk in _chunks(memoryview(text.encode())):
        found, start, kept = chunk.split(), 0, []
        while changes and changes[0][0] < at + len(found):
            place, change = changes.popleft()
            kept += [] if repeated else found[start:place - at]
            start, repeated = place - at, repeated + change
        kept += [] if repeated else found[start:]
        at += len(found)
        out += [b" ".join(kept)] if kept else []
    return b" ".join(out).decode()


def collapsed(found: DataFrame) -> DataFrame:
    """The rows of `periodic_runs` with `collapsed`: the text in which each run is left once, its words between single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                texts = [_collapse(t, r) for t, r in zip(part.column("text").to_pylist(), part.column("runs").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "collapsed"])

    return found.mapInArrow(run, StructType([*found.schema.fields, *StructType.fromDDL("collapsed string").fields]))
