"""Aligned bases compared with the genome, position by position.

A row for every base would be a hundred times the records. Instead, the genome is
divided into cells of 10,000 bases, and each record's aligned stretches are cut at
their borders. A task then reads, for one cell after another, the genome's bases,
the known variant sites and the stretches, and keeps a few sums for each position.
Records are shuffled once, and no join is needed. The stretches of a cell that very
many records start in are dealt over several tasks, whose sums are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.common import small
from strandline.functions.cigar import query_length

CELL = 10_000
# Records of a cell that one task takes.
DEEP = 500_000

BASES = "ACGT"
_NONE = 4
_CODE = np.full(256, _NONE, np.uint8)
for _i, _base in enumerate(BASES):
    _CODE[ord(_base)] = _CODE[ord(_base.lower())] = _i

_PLACE = "contig string, cell long, kind int, key string, start long, hash long, bases string, marks string"
_GENOME, _SITE, _READ = range(3)


@lru_cache(1 << 14)
def _stretches(cigar: str) -> list[tuple[int, int, int]]:
    """Aligned runs: offset in the read, offset in the genome, length."""
    out, read, genome = [], 0, 0
    for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar):
        n = int(n)
        if op in "M=X":
            out.append((read, genome, n))
        read += n if op in "MIS=X" else 0
        genome += n if op in "MDN=X" else 0
    return out


def _cut_reads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for key, contig, pos, cigar, seq, qual, hash_ in zip(*(c.to_pylist() for c in rows.columns)):
            for read, genome, n in _stretches(cigar):
                while n > 0:
                    start = pos + genome
                    cell = (start - 1) // CELL
                    some = min(n, (cell + 1) * CELL + 1 - start)
                    out.append((contig, cell, _READ, key, start, hash_, seq[read : read + some], qual[read : read + some]))
                    read, genome, n = read + some, genome + some, n - some
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _PLACE.split(", ")])


def _cut(rows: DataFrame, kind: int, start: Column, text: Column) -> DataFrame:
    """Genome pieces or sites, cut at the borders of the cells."""
    rows = rows.select("contig", start.cast("long").alias("start"), text.alias("text")).where("text != ''")
    cell = F.explode(F.sequence(F.expr(f"(start - 1) div {CELL}"), F.expr(f"(start + length(text) - 2) div {CELL}")))
    low, high = F.greatest("start", F.col("cell") * CELL + 1), F.least(F.col("start") + F.length("text"), (F.col("cell") + 1) * CELL + 1)
    part = F.substring("text", (low - F.col("start") + 1).cast("int"), (high - low).cast("int"))
    none = F.lit(None)
    return rows.withColumn("cell", cell).select("contig", "cell", F.lit(kind).alias("kind"), none.cast("string").alias("key"), low.alias("start"), none.cast("long").alias("hash"), part.alias("bases"), part.alias("marks"))


def _laid_out(records: DataFrame, key: str, genome: DataFrame, sites: DataFrame | None, deep: int) -> DataFrame:
    """The genome, the sites and the usable records' stretches, cell by cell."""
    hash_ = F.xxhash64(*(F.col(c) for c in records.columns))
    whole = (query_length("cigar") == F.length("seq")) & (F.length("seq") == F.length("qual"))
    usable = records.where(F.col("contig").isNotNull() & F.col("pos").isNotNull() & whole)
    reads = usable.select(F.col(key).alias("key"), "contig", "pos", "cigar", "seq", "qual", hash_.alias("hash")).mapInArrow(_cut_reads, _PLACE)
    fixed = _cut(genome, _GENOME, F.col("start"), F.col("seq"))
    if sites is not None:
        fixed = fixed.union(_cut(sites, _SITE, F.col("pos"), F.col("ref")))
    many = usable.groupBy("contig", F.expr(f"(pos - 1) div {CELL}").alias("cell")).count().where(F.col("count") > deep)
    many = small(many.select("contig", "cell", F.ceil(F.col("count") / deep).cast("int").alias("tasks")))
    # Share 0 is a whole cell; the shares of a divided one count from 1.
    reads = reads.join(many, ["contig", "cell"], "left").withColumn("share", F.coalesce(F.pmod("hash", F.col("tasks")).cast("int") + 1, F.lit(0)))
    shares = F.when(F.col("tasks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.col("tasks")))
    fixed = fixed.join(many, ["contig", "cell"], "left").withColumn("share", F.explode(shares))
    place = ["contig", "cell", "share"]
    return fixed.unionByName(reads).drop("tasks").repartition(*place).sortWithinPartitions(*place, "kind", "key", "start", "hash")


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, cuts, data = column.cast(pa.binary()).buffers()
    cuts = np.frombuffer(cuts, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), cuts


def _codes(column: pa.Array) -> np.ndarray:
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each run of stretches with one cell and key: both, the genome's codes
    and known sites in the cell, and of each base its place, code and quality.
    Equal stretches of equal records count once."""
    place = last = genome = known = None
    for rows in batches:
        if not rows.num_rows:
            continue
        cell, share, kind, start = (rows.column(c).to_numpy() for c in ("cell", "share", "kind", "start"))
        hash_ = rows.column("hash").fill_null(0).to_numpy()
        codes = np.stack([_codes(rows.column("contig")), cell, share, kind, _codes(rows.column("key"))])
        edges = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1
        (bases, cuts), (marks, mark_cuts) = _bytes(rows.column("bases")), _bytes(rows.column("marks"))
        for low, high in zip([0, *edges.tolist()], [*edges.tolist(), rows.num_rows]):
            here = rows.column("contig")[low].as_py(), int(cell[low]), int(share[low])
            if here != place:
                place, last = here, None
                genome, known = np.full(CELL, _NONE, np.uint8), np.zeros(CELL, bool)
            at = start[low:high] - here[1] * CELL - 1
            if kind[low] != _READ:
                for i, a in zip(range(low, high), at.tolist()):
                    n = int(cuts[i + 1] - cuts[i])
                    if kind[low] == _SITE:
                        known[a : a + n] = True
                    else:
                        genome[a : a + n] = _CODE[bases[cuts[i] : cuts[i + 1]]]
                continue
            key, h = rows.column("key")[low].as_py(), hash_[low:high]
            new = np.ones(high - low, bool)
            new[1:] = (at[1:] != at[:-1]) | (h[1:] != h[:-1])
            new[0] = (key, at[0], h[0]) != last
            last = key, at[-1], h[-1]
            own = np.flatnonzero(new) + low
            sizes = cuts[own + 1] - cuts[own]
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            spread = lambda x: np.repeat(x, sizes) + step
            yield here, key, genome, known, spread(at[new]), _CODE[bases[spread(cuts[own])]], marks[spread(mark_cuts[own])].astype(np.int64) - 33


def count_mismatches(records: DataFrame, genome: DataFrame, sites: DataFrame, key: str = "read_group", deep: int = DEEP) -> DataFrame:
    """``key, reported, bases, mismatches``: per key and reported quality, the
    aligned bases outside known sites and how many differ from the genome.

    N counts nowhere, equal records count once, and upper and lower case are the
    same. ``records`` must have their qualities as Phred+33."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, np.ndarray] = {}
        for _, name, genome_, known, at, code, quality in _compared(batches):
            counted = (code < _NONE) & (genome_[at] < _NONE) & ~known[at]
            wrong = code[counted] != genome_[at[counted]]
            found[name] = found.get(name, 0) + np.bincount(quality[counted] * 2 + wrong, minlength=512)
        out = [(name, q, int(n[2 * q] + n[2 * q + 1]), int(n[2 * q + 1])) for name, n in found.items() for q in range(256) if n[2 * q] + n[2 * q + 1]]
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int64(), pa.int64()))], ["key", "reported", "bases", "mismatches"])

    counted = _laid_out(records, key, genome, sites, deep).mapInArrow(count, "key string, reported int, bases long, mismatches long")
    return counted.groupBy(F.col("key").alias(key), "reported").agg(F.sum("bases").alias("bases"), F.sum("mismatches").alias("mismatches"))


_SUMS = ["n", "quality", "own", "other", "half"]


def sum_evidence(records: DataFrame, genome: DataFrame, key: str, least_quality: int = 10, deep: int = DEEP) -> DataFrame:
    """``key, contig, pos, ref`` and ``evidence`` for each position at which a
    record of the key has another base than the genome.

    ``evidence`` has an entry for each of A, C, G and T: ``base``, ``n`` (records
    with it), ``quality`` (their sum), and the sums of the natural logarithms of the
    chance to read it when both alleles are that base (``own``), neither is
    (``other``) or one is (``half``). Bases of a lower quality don't count."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "contig", "pos", "ref", *(f"{s}_{b}" for s in _SUMS for b in BASES)]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), *[pa.float64()] * (len(_SUMS) * len(BASES))]
        now = sums = codes = None

        def done() -> pa.RecordBatch:
            (contig, cell, share), name = now
            counts = sums[0].reshape(len(BASES), CELL)
            own = np.where(codes < _NONE, np.take_along_axis(counts, np.minimum(codes, 3)[None, :].astype(np.int64), 0)[0], 0)
            # Other tasks may have the differing records of a divided cell.
            at = np.flatnonzero(counts.sum(axis=0) > (own if share == 0 else 0))
            n = len(at)
            values = [[name] * n, [contig] * n, cell * CELL + 1 + at, [BASES[i] for i in codes[at]], *sums.reshape(-1, CELL)[:, at]]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        for here, name, codes_, _, at, code, quality in _compared(batches):
            if (here, name) != now:
                if now:
                    yield done()
                now, codes, sums = (here, name), codes_, np.zeros((len(_SUMS), len(BASES) * CELL))
            counted = (code < _NONE) & (codes[at] < _NONE) & (quality >= least_quality)
            spot, q = code[counted].astype(np.int64) * CELL + at[counted], quality[counted]
            wrong = 10.0 ** (-q / 10)
            for i, weight in enumerate((None, q, np.log1p(-wrong), np.log(wrong / 3), np.log((1 - wrong + wrong / 3) / 2))):
                sums[i] += np.bincount(spot, weight, len(BASES) * CELL)
        if now:
            yield done()

    columns = ", ".join(f"{s}_{b} double" for s in _SUMS for b in BASES)
    found = _laid_out(records, key, genome, None, deep).mapInArrow(add, f"key string, contig string, pos long, ref string, {columns}")
    found = found.groupBy(F.col("key").alias(key), "contig", "pos", "ref").agg(*(F.sum(f"{s}_{b}").alias(f"{s}_{b}") for s in _SUMS for b in BASES))
    entries = [F.struct(F.lit(b).alias("base"), *(F.col(f"{s}_{b}").alias(s) for s in _SUMS)) for b in BASES]
    return found.select(key, "contig", "pos", "ref", F.array(*entries).alias("evidence"))
