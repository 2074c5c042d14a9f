"""Alignment with short insertions and deletions, for reads that no ungapped
placement fits.

A seed of 20 exact bases says where a read may lie. Seeds of one read that lie close
together share one window of the genome, in which a banded dynamic program aligns the
whole read. Each Arrow batch of windows is computed at once, one read base after the
other; only placements within the limit are traced back to a CIGAR.

Most windows of a read from a repeat differ too much from it. A count of the read's short
words that the window lacks shows this at a small part of the program's cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strandline.common import small
from strandline.operators.align import GenomeWindows, Layout, SeedIndex, diagonals, strands

DEFAULT_LOSS = 22
SEED = Layout(1, 20)
# What a placement loses against a perfect one, which scores 1 for each base: a mismatch
# scores -4, a gap -6 and each base of a gap -1.
MISMATCH, GAP, INSERTED_BASE, DELETED_BASE = 5, 6, 2, 1
NEVER = 1 << 29
# Cells of the dynamic program held for tracing back (one byte each). What one step of it
# reads and writes should stay in a processor's cache.
CELLS = 1 << 22
# Bases of the words that tell whether a window can hold a read.
WORD = 8
# What led to a cell: an insertion, a deletion, and whether these began there.
_INSERTED, _DELETED, _LONGER_INSERTION, _LONGER_DELETION = 1, 2, 4, 8


def _trace(steps: np.ndarray, band: int) -> tuple[int, str]:
    """First band cell and CIGAR of the placement that ends in cell ``band``."""
    i, k, state, ops = len(steps) - 1, band, "M", []
    while True:
        ops.append(state)
        if state == "M":
            i -= 1
            longer = False
        elif state == "I":
            longer = steps[i, k] & _LONGER_INSERTION
            i, k = i - 1, k + 1
        else:
            longer = steps[i, k] & _LONGER_DELETION
            k -= 1
        if i == 0:
            break
        if not longer:
            deleted = state != "D" and steps[i, k] & _DELETED
            state = "D" if deleted else "I" if steps[i, k] & _INSERTED else "M"
    ops.reverse()
    edges = [0, *(j for j in range(1, len(ops)) if ops[j] != ops[j - 1]), len(ops)]
    return k, "".join(f"{b - a}{ops[a]}" for a, b in zip(edges, edges[1:]))


def place_in_windows(reads: np.ndarray, windows: np.ndarray, limit: int) -> list[tuple[int, int, str] | None]:
    """Best placement of each read in its window: loss, offset and CIGAR, or None if it
    loses more than ``limit``.

    Both are byte arrays with one row per pair; base ``i`` of a read may meet window
    base ``i`` and as many after it as the window is longer. A window's zero bytes lie
    outside the contig. Reads begin and end with an aligned base."""
    n, length = reads.shape
    width = windows.shape[1] - length + 1
    cells = DELETED_BASE * np.arange(width, dtype=np.int32)
    steps = np.zeros((length + 1, n, width), np.uint8)
    best = np.zeros((n, width), np.int32)
    opening = inserted = np.full((n, width + 1), NEVER, np.int32)
    for i in range(length):
        base, met = reads[:, i : i + 1], windows[:, i : i + width]
        cost = np.where((base != met) | (base == ord("N")), np.int32(MISMATCH), np.int32(0))
        cost[met == 0] = NEVER
        aligned = np.minimum(best + cost, NEVER)
        new, longer = opening[:, 1:] + GAP + INSERTED_BASE, inserted[:, 1:] + INSERTED_BASE
        step = np.where(longer < new, _LONGER_INSERTION, 0).astype(np.uint8)
        insertion = np.minimum(np.minimum(new, longer), NEVER)
        step[insertion < aligned] |= _INSERTED
        either = np.minimum(aligned, insertion)
        deletion = np.full((n, width), NEVER, np.int32)
        deletion[:, 1:] = np.minimum.accumulate(either - cells, axis=1)[:, :-1] + cells[1:] + GAP
        step[:, 1:][deletion[:, :-1] < either[:, :-1] + GAP] |= _LONGER_DELETION
        step[deletion < either] |= _DELETED
        steps[i + 1] = step
        best = np.minimum(either, deletion)
        # The cell after the band is never reached.
        opening, inserted = np.full((2, n, width + 1), NEVER, np.int32)
        opening[:, :-1], inserted[:, :-1] = best, insertion
    ends = aligned.argmin(axis=1)
    costs = aligned[np.arange(n), ends]
    return [(int(c), *_trace(steps[:, j], int(ends[j]))) if c <= limit else None for j, c in enumerate(costs)]


def least_losses(reads: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A bound that no placement of a read in its window can undercut, for the arrays of
    :func:`place_in_windows`. A word of the read that the window doesn't hold where it may
    lie costs a mismatch or a part of a gap, and neither is cheaper than a mismatch."""
    n, length = reads.shape
    width = windows.shape[1] - length + 1
    missing = np.zeros(n, np.int32)
    for at in range(0, length - WORD + 1, WORD):
        word = np.ascontiguousarray(reads[:, at : at + WORD]).view(np.uint64)
        met = np.ndarray((n, width), np.uint64, windows, at, (windows.shape[1], 1))
        missing += ~(met == word).any(axis=1)
    return MISMATCH * missing


def _place(limit: int, gap: int):
    @arrow_udf("struct<loss: int, offset: int, cigar: string>")
    def place(reads: pa.Array, windows: pa.Array, before: pa.Array) -> pa.Array:
        """``before`` bases of a window are missing at the contig's start."""
        reads, windows, before = reads.to_pylist(), windows.to_pylist(), before.to_pylist()
        found: list[tuple[int, int, str] | None] = [None] * len(reads)
        by_length: dict[int, list[int]] = {}
        for i, read in enumerate(reads):
            by_length.setdefault(len(read), []).append(i)
        for length, rows in by_length.items():
            whole = length + 3 * gap - 1
            bases = np.frombuffer("".join(reads[i] for i in rows).encode("ascii", "replace"), np.uint8).reshape(-1, length)
            around = np.frombuffer(b"".join((bytes(before[i]) + windows[i]).ljust(whole, b"\0") for i in rows), np.uint8).reshape(-1, whole)
            near = np.flatnonzero(least_losses(bases, around) <= limit)
            step = max(1, CELLS // (length * 3 * gap))
            for part in (near[a : a + step] for a in range(0, len(near), step)):
                for i, x in zip(part, place_in_windows(bases[part], around[part], limit)):
                    found[rows[i]] = x
        return pa.array([x and dict(zip(("loss", "offset", "cigar"), x)) for x in found], pa.struct([("loss", pa.int32()), ("offset", pa.int32()), ("cigar", pa.string())]))

    return place.asNondeterministic()


def align_gapped(reads: DataFrame, genome: DataFrame, contigs: DataFrame, max_loss: int = DEFAULT_LOSS) -> DataFrame:
    """Best placement, gaps allowed, of every typed read that has one.

    A placement scores 1 for each matching base, -4 for a mismatch, and -6 for a gap and
    -1 for each base in it. Every placement is found that loses at most ``max_loss``
    against the read's length and matches one of the read's segments of 20 bases exactly.
    The best has the highest score, then the first place.

    Returns file, ordinal, contig_idx, contig, pos, reverse, score, cigar and mapq: 0 if a
    place elsewhere scores the same, else 60."""
    max_gap = max(1, (max_loss - GAP) // DELETED_BASE)
    idx = SeedIndex(genome, contigs, reads)
    st = strands(reads.where(F.length("seq") >= SEED.width))
    offsets = F.sequence(F.lit(0), F.col("length") - SEED.width, F.lit(SEED.width))
    seeds = st.select("file", "ordinal", "reverse", F.col("s").cast("binary").alias("s"), F.explode(offsets).alias("off"))
    seeds = seeds.select("file", "ordinal", "reverse", "off", SEED.key(F.col("s"), F.col("off"), (0,)).alias("key")).where("key is not null")
    hits = diagonals(seeds, idx.seeds([SEED]))
    start = (F.floor(F.col("pos") / max_gap) * max_gap - max_gap).alias("start")
    near = hits.select("file", "ordinal", "reverse", "contig_idx", start).distinct()

    wide = GenomeWindows(genome, contigs, (idx.span - idx.chunk) + 3 * max_gap)
    first = F.greatest("start", F.lit(1))
    chunk_start = (F.floor((first - 1) / wide.chunk) * wide.chunk + 1).cast("long")
    met = near.join(st.hint("merge"), ["file", "ordinal", "reverse"]).withColumn("chunk_start", chunk_start)
    met = met.join(wide.chunks.hint("merge"), ["contig_idx", "chunk_start"])
    before = (first - F.col("start")).cast("int")
    window = F.substring("chunk_seq", (first - F.col("chunk_start") + 1).cast("int"), F.col("length") + 3 * max_gap - 1 - before)
    placed = met.withColumn("p", _place(max_loss, max_gap)("s", window, before)).where("p is not null")

    names = small(idx.contigs.select("contig_idx", "contig"))
    place = F.struct("contig_idx", (F.col("start") + F.col("p.offset")).alias("pos"), "reverse", F.col("p.cigar").alias("cigar"))
    losses = placed.groupBy("file", "ordinal", "length", F.col("p.loss").alias("loss")).agg(F.min(place).alias("a"), F.max(place).alias("z"), F.count_distinct("reverse").alias("strands"))
    best = losses.groupBy("file", "ordinal").agg(F.min(F.struct("loss", "length", "a", "z", "strands")).alias("b")).select("file", "ordinal", "b.*")
    # One gap can often be written at several places.
    alone = (F.col("a.contig_idx") == F.col("z.contig_idx")) & (F.col("z.pos") - F.col("a.pos") <= max_gap) & (F.col("strands") == 1)
    found = best.select("file", "ordinal", "a.*", (F.col("length") - F.col("loss")).alias("score"), F.when(alone, 60).otherwise(0).alias("mapq"))
    return found.join(names, "contig_idx").select("file", "ordinal", "contig_idx", "contig", "pos", "reverse", "score", "cigar", "mapq")
