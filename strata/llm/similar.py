"""Group documents whose word shingles nearly coincide, by exact Jaccard similarity.

The n-gram order is cut into fragments. Two documents' overlap is counted in each fragment on its
own and summed per pair, so even long documents travel in small parts. Before that, fragment
sizes alone rule most pairs out, and then the sizes of finer parts, more of them the longer a document.

Pairs to compare come from rare shingles: two documents that are 90 percent similar share one among
the rarest tenth of each. Within a group that shares one, documents are first compared with a single member; only
those that stay unconnected are compared with each other, so large groups don't square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.arrow import annotate, lists, slices
from strata.llm.graph import components
from strata.llm.shipping import ship_code
from strata.session import workspace

SHINGLE_WORDS = 3
#: Least similarity in percent, unless asked otherwise.
PERCENT = 90
#: Most fragments of a document, a power of two, and how many shingles one has before there are more fragments.
FRAGMENTS = 32
FRAGMENT_SHINGLES = 64
#: Fragment sizes are kept in two bytes each, which is enough for sets of up to so many shingles.
SIZED = 800_000
#: Frequent shingles that are looked at last when candidates are sought; the choice changes only speed.
FREQUENT = 200_000
#: Shingles that a task counts at once, a few hundred megabytes of memory at most.
COUNTED = 8_000_000
#: Columns with a row's number and with its id.
ROW, OWN = "row_of_document", "id_of_document"
#: Tables of up to so many bytes are sent to all executors; larger ones are joined by shuffling.
BROADCAST_BYTES = 32_000_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order of their hash, all in a row, and how many it has."""
    w = words.split(texts, words.NOT_SPACE)
    hashed = words.hashes(w, words.NOT_SPACE)
    rolling = np.zeros(len(hashed), np.uint64)
    for k in range(size):
        n = max(len(hashed) - k, 0)
        rolling[:n] = words.mix(rolling[:n] + hashed[k:] + np.uint64(k))
    found = []
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if b - a >= size:
            s = np.sort(rolling[a:b - size + 1])
            found.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:  # a short text is one shingle, unlike any longer text's
            found.append(words.mix(np.bitwise_xor.reduce(words.mix(hashed[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True) + np.uint64(b - a)))
        else:
            found.append(hashed[:0])
    return np.concatenate(found) if found else hashed[:0], np.array([len(s) for s in found], np.int64)


def frequent_shingles(docs: DataFrame, text_column: str, size: int = SHINGLE_WORDS, limit: int = FREQUENT) -> np.ndarray:
    """Shingles that many documents share, the most frequent ones last.

    They are counted where two documents close to each other in the table share one. The more documents
    share a shingle, the surer it is noticed, so what is missed stays small however long the table is.
    """
    ship_code(docs.sparkSession)

    def shared(sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        s, counts = (np.concatenate(x) for x in zip(*sets))
        ends = np.cumsum(counts)
        sums = np.diff(np.append(np.uint64(0), np.cumsum(s))[np.append(0, ends)])
        distinct = np.zeros(len(counts), bool)
        distinct[np.unique(sums, return_index=True)[1]] = True  # copies say nothing about how many texts share a shingle
        s = np.sort(s[np.repeat(distinct, counts)])
        first = np.flatnonzero(np.append(True, s[1:] != s[:-1])) if len(s) else np.zeros(0, int)
        n = np.diff(np.append(first, len(s)))
        return pa.RecordBatch.from_arrays([pa.array(s[first[n > 1]].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            texts = batch.column(0).cast(pa.string())
            for start, stop in slices(texts, 8_000_000):
                sets.append(shingle_sets(texts.slice(start, stop - start), size))
                held += len(sets[-1][0])
                if held >= COUNTED:
                    yield shared(sets)
                    sets, held = [], 0
        if sets:
            yield shared(sets)

    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 2").checkpoint()
    # the least count of which no more than `limit` shingles come to the driver
    least, taken = None, 0
    for n, shingles in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        taken += shingles
        if taken > limit:
            break
        least = n
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "shingle"])
    return top["shingle"].to_numpy(np.int64).view(np.uint64)


def _profiles(s: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> pa.ListArray:
    """How many shingles lie in each of 2, 4, 8, ... equal parts of the hash space, four to eight a part on average.

    A part of a hash space can't hold over 127 of them by any realistic chance, so a byte is enough.
    """
    bits = np.maximum(np.frexp(counts.astype(float))[1].astype(np.int64) - 3, 1)
    parts = np.int64(1) << bits
    at = (np.cumsum(parts) - parts)[owner] + (s >> (64 - bits[owner]).astype(np.uint64)).astype(np.int64)
    return lists(parts, pa.array(np.minimum(np.bincount(at, minlength=int(parts.sum())), 127).astype(np.int8)))


def _rarest(s: np.ndarray, counts: np.ndarray, owner: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> pa.ListArray:
    """The rarest shingles of each set, of which a similar set must share one."""
    at = words.find(common, s)
    order = np.argsort((owner << 32) + np.where(at >= 0, rank[at] + 1 if len(rank) else 0, 0), kind="stable")
    place = np.arange(len(s)) - (np.cumsum(counts) - counts)[owner]
    needed = np.where(counts * (100 - percent) >= percent, counts - -(-percent * counts // 100) + 1, 0)  # smaller sets have only equal ones
    return lists(needed, pa.array(s[order][place < needed[owner]].view(np.int64)))


def _describe(texts: pa.Array, common: np.ndarray, rank: np.ndarray, size: int, percent: int) -> list[pa.Array]:
    """Set size, a key of the whole set, sizes by fragment and finer part, and the rarest shingles."""
    s, counts = shingle_sets(texts, size)
    n, owner = len(counts), np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    sizes = np.bincount(owner * FRAGMENTS + (s >> np.uint64(59)).astype(np.int64), minlength=n * FRAGMENTS)
    sums = [np.diff(np.append(np.uint64(0), np.cumsum(words.mix(s + np.uint64(k))))[np.append(first, len(s))]).view(np.int64) for k in (0, 1)]
    return [pa.array(counts), pa.array(sums[0]), pa.array(sums[1]),
            lists(np.full(n, FRAGMENTS), pa.array(np.minimum(sizes, 32767).astype(np.int16))),
            _profiles(s, counts, owner), _rarest(s, counts, owner, common, rank, percent)]


def _fits(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether so large an overlap makes two sets of sizes a and b similar."""
    return overlap * (100 + percent) >= percent * (a + b)


def _small(rows: DataFrame) -> DataFrame:
    """Write the rows down, and mark them for broadcasting if they take few bytes."""
    rows = rows.checkpoint()
    width = {"array<tinyint>": 1, "array<smallint>": 2, "array<bigint>": 8}
    arrays = [F.size(name) * width[kind] for name, kind in rows.dtypes if kind in width]
    taken = rows.agg(F.sum(sum(arrays, F.lit(16 * len(rows.columns))))).first()[0] or 0
    return F.broadcast(rows) if taken <= BROADCAST_BYTES else rows


def _overlaps(docs: DataFrame, pairs: DataFrame, text_column: str, size: int, percent: int) -> DataFrame:
    """The pairs that are similar. `pairs` has the ids `a`, `b` and the set sizes `n_a`, `n_b`.

    The longer a pair's documents are, the more fragments they are cut into.
    """
    def cut(texts: pa.Array) -> list[pa.Array]:
        s, counts = shingle_sets(texts, size)
        fragment = np.repeat(np.arange(len(counts)), counts) * FRAGMENTS + (s >> np.uint64(59)).astype(np.int64)
        by = np.bincount(fragment, minlength=len(counts) * FRAGMENTS)
        return [lists(np.full(len(counts), FRAGMENTS), lists(by, pa.array(s.view(np.int64))))]

    def fragments(side: str, ids: DataFrame) -> DataFrame:
        named = docs.select(F.col(ROW).alias(side), F.col(text_column).alias("text"))
        width = (FRAGMENTS / F.col("parts")).cast("int")
        joined = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.flatten(F.slice("fragments", i * width + 1, width)))
        return (annotate(named.join(ids, side), "text", [side, "parts"], "fragments array<array<long>>", cut)
                .select(side, "parts", F.posexplode(joined).alias("fragment", f"shingles_{side}")).where(F.size(f"shingles_{side}") > 0))

    doublings = F.ceil(F.log2(F.greatest("n_a", "n_b") / FRAGMENT_SHINGLES))
    parts = F.least(F.lit(FRAGMENTS), F.pow(F.lit(2), F.greatest(doublings, F.lit(0))).cast("int"))
    pairs = _small(pairs.withColumn("parts", parts))
    left = fragments("a", _small(pairs.select("a", "parts").distinct())).join(pairs, ["a", "parts"])
    right = fragments("b", _small(pairs.select("b", "parts").distinct()))
    counted = (left.join(right, ["b", "parts", "fragment"]).groupBy("a", "b", "n_a", "n_b")
               .agg(F.sum(F.size(F.array_intersect("shingles_a", "shingles_b"))).alias("overlap")))
    return counted.where(_fits(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def _room(a: str, b: str) -> Column:
    """The largest overlap that two sets' fragment sizes leave room for."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda t, x: t + x)


def _sizes_fit(a: str, b: str, n_a: str, n_b: str, percent: int) -> Column:
    """Whether the fragment sizes of two sets leave room for enough overlap; of the largest sets they don't tell."""
    return (F.least(n_a, n_b) > SIZED) | _fits(_room(a, b), F.col(n_a), F.col(n_b), percent)


def _halved(profile: Column) -> Column:
    """The profile with each two neighbouring parts taken together."""
    return F.transform(F.sequence(F.lit(0), (F.size(profile) / 2 - 1).cast("int")),
                       lambda i: (profile[i * 2] + profile[i * 2 + 1]).cast("tinyint"))


def _plausible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose profiles leave room for enough overlap. Sets of similar size differ by one halving at most."""
    side = lambda x: profiles.select(F.col("id").alias(x), F.col("profile").alias(f"profile_{x}"))
    a, b = F.col("profile_a"), F.col("profile_b")
    room = (F.when(F.size(a) > F.size(b), _room(_halved(a), b)).when(F.size(a) < F.size(b), _room(a, _halved(b))).otherwise(_room(a, b)))
    return (side("b").join(_small(side("a").join(_small(pairs), "a")), "b")
            .where(_fits(room, F.col("n_a"), F.col("n_b"), percent)).select("a", "b", "n_a", "n_b"))


def _written(rows: DataFrame) -> DataFrame:
    """Write many rows down; as compressed columns they take a fraction of a checkpoint's disk space."""
    path = f"{workspace(rows.sparkSession, 'similar')}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(docs: DataFrame) -> DataFrame:
    """Write the documents down with a number for each row, which ids needn't be."""
    return _written(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _placed(docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """Each numbered row's `id`, `n_shingles` and, if it is in a group of several, the group's `first` row: the one with the smallest id."""
    if not 50 <= percent <= 99:
        raise ValueError(f"percent must be from 50 to 99, not {percent}")
    common = frequent_shingles(docs, text_column, size)
    order = np.argsort(common)
    common, rank = common[order], order
    described = _written(annotate(docs.withColumn(OWN, F.col(id_column)), text_column, [ROW, OWN], "n_shingles long, key_1 long, key_2 long, sizes array<smallint>, profile array<tinyint>, rare array<long>",
                         lambda texts: _describe(texts, common, rank, size, percent)).withColumnRenamed(ROW, "id"))
    same = ["n_shingles", "key_1", "key_2"]
    first = described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("same_as"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copies = _small(described.select("id", *same).join(_small(first), same).select("id", "same_as"))
    sets = (described.select("id", F.col("n_shingles").alias("n"), "sizes", "rare").where(F.size("rare") > 0)
            .join(copies.where("id != same_as"), "id", "left_anti"))

    rarest = sets.select("id", "n", F.posexplode("rare").alias("place", "shingle"))
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    # most shingles are in one document only
    several = _small(rarest.groupBy("shingle").count().where("count > 1").select("shingle"))
    shared = _written(rarest.join(several, "shingle"))
    # one member of each group and size band speaks for it: the one with the fewest rarer shingles
    band = F.floor(F.log("n") / float(-np.log(percent / 100))).alias("band")
    speaker = shared.groupBy("shingle", band).agg(F.min(F.struct("place", "id")).alias("speaker"))
    spoken = (shared.withColumn("band", band).join(speaker, ["shingle", "band"]).where("id != speaker.id")
              .select(F.greatest("id", "speaker.id").alias("a"), F.least("id", "speaker.id").alias("b")).distinct())
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sizes").alias(f"sizes_{x}"))
    possible = (side("b").join(_small(side("a").join(_small(spoken), "a")), "b")
                .where(_sizes_fit("sizes_a", "sizes_b", "n_a", "n_b", percent)).select("a", "b", "n_a", "n_b"))
    profiles = described.select("id", "profile")
    links = _overlaps(docs, _plausible(possible, profiles, percent), text_column, size, percent)
    groups = components(links)

    # groups with several components left: compare across them, as far as rarer shingles leave room
    placed = shared.join(_small(groups.select(F.col("a").alias("id"), F.col("b").alias("component"))), "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The first shingle that two similar documents share comes early in the shorter one. So a row needs an early
    # one of another component, or is early itself.
    early = _fits(F.col("n") - F.col("place"), F.col("n"), F.col("n"), percent)
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min(F.when(early, F.col("component"))).alias("early_low"), F.max(F.when(early, F.col("component"))).alias("early_high")).where("low < high")
    meets = early | F.coalesce((F.col("early_low") != F.col("component")) | (F.col("early_high") != F.col("component")), F.lit(False))
    left = _written(placed.join(open_, "shingle").select(*placed.columns, meets.alias("meets")))
    # Of two documents, the one whose rare shingles end earlier in the order has every one of them that both share
    # among the other's, too. So an overlap is at most those that other components have, and all that aren't rare.
    matched = left.groupBy("id").agg(F.count("*").alias("matched"))
    left = left.where("meets").drop("meets").join(_small(matched), "id").withColumn("rest", F.col("n") - needed)
    left = left.join(sets.select("id", "sizes"), "id")
    x, y = left.alias("x"), left.alias("y")
    # what comes before the first shingle that both have isn't in the overlap
    ahead = lambda side: _fits(F.col(f"{side}.n") - F.col(f"{side}.place"), F.col("x.n"), F.col("y.n"), percent)
    across = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
                     & _fits(F.least("x.matched", "y.matched") + F.greatest("x.rest", "y.rest"), F.col("x.n"), F.col("y.n"), percent)
                     & ahead("x") & ahead("y")
                     & _sizes_fit("x.sizes", "y.sizes", "x.n", "y.n", percent))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct())
    more = _overlaps(docs, _plausible(across, profiles, percent), text_column, size, percent)
    groups = components(groups.unionByName(more))
    # with the smallest row of each group, which components() leaves out
    groups = _small(groups.unionByName(groups.select(F.col("b").alias("a"), "b").distinct()).select(F.col("a").alias("same_as"), F.col("b").alias("linked_to")))

    placed = (described.select("id", OWN, "n_shingles").join(copies, "id", "left").withColumn("group", F.coalesce("same_as", "id"))
              .join(groups.withColumnRenamed("same_as", "group"), "group", "left").withColumn("group", F.coalesce("linked_to", "same_as")))
    first = placed.where("group is not null").groupBy("group").agg(F.min(F.struct(F.col(OWN).isNull().alias("missing"), F.col(OWN).alias("id"), F.col("id").alias("row"))).alias("first"))
    return placed.join(_small(first), "group", "left").select(F.col("id").alias(ROW), F.col(OWN).alias("id"), "n_shingles", "first")


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's id, `n_shingles`, and `component_id`, the smallest id that links lead to.

    Documents link when their sets of shingles, `size` words each, have a Jaccard similarity of
    `percent` (50 to 99) or more; A-Z count as lower case. A text of fewer words is a single
    shingle. NULL and empty texts have none and link with nothing. Equal texts are one set from
    the start, so thousands of copies cost no more than one. Every row comes back once, also if
    its id is repeated or NULL; a group's `component_id` is NULL only if all its ids are. An empty
    table gives no rows.
    """
    placed = _placed(_numbered(docs.select(id_column, text_column)), id_column, text_column, size, percent)
    return placed.select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"))


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those that `similar_groups` links to one with a smaller id; of equal ids one row stays."""
    numbered = _numbered(docs)
    copies = _placed(numbered, id_column, text_column, size, percent).where(F.col(ROW) != F.col("first.row")).select(ROW)
    return numbered.join(_small(copies), ROW, "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
