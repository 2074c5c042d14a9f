"""Near-duplicate documents by min-max hashing.

A document is its set of word shingles. Under each of a few hash permutations
both the least and the greatest value of the set are kept, so one evaluation
gives two signature values, each equal for two sets with a chance of their
Jaccard similarity. Bands of four values send similar sets to common buckets;
the number of bands follows from the threshold and the accepted miss rate.

Every link is confirmed on the full sets:

1. Documents with equal sets form a class, which counts as one from here on.
2. Each class is compared with two members of each of its buckets. In a group of
   copies this links most of them without comparing all pairs.
3. Where a bucket still holds several components, only classes outside its
   largest part are compared with the rest, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.words import NOT_SPACE, blocks, find_words, hash_spans, mix, per_text

WIDTH = 5
SIMILARITY_PERCENT = 80
MISSED = 1e-6
_ROWS = 4
_BLOCK = 1000


def shingle_sets(data: np.ndarray, cuts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, one text after the other, and the
    cuts between them. A text of fewer words is one shingle."""
    starts, ends, counts = find_words(data, cuts, NOT_SPACE)
    hashes = np.append(hash_spans(data, starts, ends, fold=True), np.zeros(width, np.uint64))
    words = np.diff(counts)
    sizes = np.where(words == 0, 0, np.maximum(words - width + 1, 1))
    text = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(text)) + np.repeat(counts[:-1] - (np.cumsum(sizes) - sizes), sizes)
    short = np.minimum(words[text], width)
    shingle = np.zeros(len(text), np.uint64)
    for k in range(width):
        shingle = np.where(k < short, mix(shingle * np.uint64(3) + hashes[at + k]), shingle)
    _, first = np.unique(mix(shingle ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    first.sort()
    return shingle[first], np.searchsorted(text[first], np.arange(len(words) + 1))


def _names(sets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have the same."""
    sums = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64)


def _signatures(width: int, bands: int) -> Callable:
    permutations = -(-bands * _ROWS // 2)
    seeds = mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, cuts in blocks(batches, "_text"):
            sets, edges = shingle_sets(data, cuts, width)
            some = np.flatnonzero(np.diff(edges))
            values = np.zeros((2 * permutations, len(some)), np.uint64)
            for p, seed in enumerate(seeds if len(some) else []):
                h = (sets ^ seed) * seed
                h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
                values[p] = np.minimum.reduceat(h, edges[some])
                values[permutations + p] = np.maximum.reduceat(h, edges[some])
            keys = np.zeros((len(some), bands), np.uint64)
            for b in range(bands):
                keys[:, b] = b + 1
                for r in range(_ROWS):
                    keys[:, b] = mix(keys[:, b] * np.uint64(3) + values[b * _ROWS + r])
            filled = np.concatenate([[0], np.cumsum(np.diff(edges) > 0) * bands])
            lists = pa.ListArray.from_arrays(pa.array(filled, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(edges)), pa.array(_names(sets, edges)), lists], ["doc_id", "n_shingles", "node", "buckets"])

    return run


def _full_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, cuts in blocks(batches, "_text"):
            sets, edges = shingle_sets(data, cuts, width)
            yield pa.RecordBatch.from_arrays([pa.array(_names(sets, edges)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sets.view(np.int64)))], ["node", "shingles"])

    return run


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): node and component, its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Both need one
    aggregation and one join, so a node with very many neighbours is no burden.
    """
    now = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = cut_lineage(small.union(least).distinct())
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.toDF("node", "component").union(roots)


def _compare(percent: int) -> Callable:
    """Links between the components of two blocks of a bucket (sides 0 and 1),
    or within one block (all on side 0)."""

    def run(rows: pa.Table) -> pa.Table:
        side, component = rows["side"].to_numpy(), rows["component"].to_numpy()
        lists = rows["shingles"].combine_chunks()
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        mark = np.zeros(codes.max(initial=0) + 1, bool)
        links: set[tuple[int, int]] = set()
        one = side.min() == side.max()
        low = 0 if one else int(np.searchsorted(side, 1))  # rows are put in order below
        for x in range(len(side) if one else low):
            first = x + 1 if one else low
            if first >= len(side) or (component[first:] == component[x]).all():
                continue
            own = codes[cuts[x] : cuts[x + 1]]
            mark[own] = True
            common = per_text(mark[codes[cuts[first] :]], cuts[first:] - cuts[first])
            mark[own] = False
            alike = 100 * common >= percent * (sizes[x] + sizes[first:] - common)
            links.update((int(component[x]), c) for c in np.unique(component[first:][alike]).tolist() if c != component[x])
        a, b = zip(*sorted(links)) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return lambda rows: run(rows.sort_by("side"))


def _rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that are left in buckets of several components. ``members`` has
    bucket, node and component."""
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    parts = parts.where("n > 2 and main.n < n").select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / _BLOCK).alias("mains"), F.ceil((F.col("n") - F.col("main.n")) / _BLOCK).alias("others"))
    # Bands often bring the same nodes together: one bucket of each kind is enough.
    rows = members.join(parts, "bucket")
    kinds = rows.groupBy("bucket").agg(F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("kind"), F.count(F.lit(1)).alias("n")).groupBy("kind", "n").agg(F.min("bucket").alias("bucket"))
    rows = rows.join(kinds.select("bucket"), "bucket")
    main = F.col("component") == F.col("main")
    block = F.pmod(F.xxhash64("node"), F.when(main, F.col("mains")).otherwise(F.col("others"))).cast("long")
    job = lambda kind, i, j, side: F.struct(F.lit(kind).alias("kind"), i.cast("long").alias("i"), j.cast("long").alias("j"), side.cast("int").alias("side"))
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    with_main = F.when(main, F.transform(upto("others"), lambda i: job(0, i, block, F.lit(1)))).otherwise(F.transform(upto("mains"), lambda j: job(0, block, j, F.lit(0))))
    among = F.when(main, F.array().cast("array<struct<kind:int,i:long,j:long,side:int>>")).otherwise(F.transform(upto("others"), lambda k: job(1, F.least(block, k), F.greatest(block, k), (block > k))))
    jobs = rows.select("bucket", "node", "component", F.explode(F.concat(with_main, among)).alias("job")).select("bucket", "node", "component", "job.*")
    return jobs.join(sets, "node").groupBy("bucket", "kind", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = SIMILARITY_PERCENT, missed: float = MISSED) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Words are parted by ASCII white space, with A-Z as a-z. A text of fewer than
    ``width`` words is one shingle; one without words, or null, has none and is
    linked with nothing. ``missed`` is the chance that a pair just similar enough
    shares no bucket.

    Returns doc_id, n_shingles, component_id (least id of the group) and kept
    (the document is its group's first). Rows with equal ids are told apart by
    their sets, and each is kept or not alike; null ids come after all others;
    other columns are ignored.
    """
    bands = math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** _ROWS)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    signed = cut_lineage(texts.mapInArrow(_signatures(width, bands), "doc_id long, n_shingles long, node long, buckets array<long>"))
    classes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.any_value("buckets").alias("buckets"))
    placed = classes.select("node", "first", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high")).where("n > 1")
    placed = cut_lineage(placed.join(shared, "bucket"))
    wanted = placed.select("node", F.col("first").alias("doc_id")).distinct()
    sets = texts.join(wanted.select("doc_id").distinct().hint("merge"), texts["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    sets = cut_lineage(sets.mapInArrow(_full_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]))

    stars = reduce(DataFrame.union, [placed.select(F.col("node").alias("a"), F.col(c).alias("b")) for c in ("low", "high")]).where("a != b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stars.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    links = pairs.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")
    linked = cut_lineage(components(links))
    members = placed.select("bucket", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    linked = components(linked.toDF("a", "b").union(_rest(members, sets, percent)))

    firsts = linked.join(classes.select("node", "first"), "node")
    firsts = firsts.join(firsts.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    alone = classes.select("node", "first")
    group = alone.join(firsts, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "node").join(group, "node", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
