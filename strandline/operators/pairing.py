"""Mate pairing of aligned reads: consistent placements and SAM fields.

A proper placement puts both mates of a fragment on one contig, facing each
other (the forward mate leftmost) within ``max_insert`` bases. Candidate
pairs are found with a binned self-join: both mates' candidates are keyed by
(fragment, contig, position div max_insert) and each mate-1 candidate meets
mate-2 candidates of its own and the two neighbouring bins only, so repeats
never produce all pairs of a fragment's candidates.

Most fragments need no more than the nearest placements of their mates. If two of
these form a proper pair, no other pair can have fewer mismatches, and every pair with
as few is made of nearest placements too. Only the other fragments are searched for
all candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import fresh_output
from strandline.functions.sequence import reverse_complement
from strandline.operators import align
from strandline.sinks.text import write_table

DEFAULT_MAX_INSERT = 1000

ALIGNED_COLUMNS = ["name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual"]


def proper_placements(cands: DataFrame, max_insert: int = DEFAULT_MAX_INSERT) -> DataFrame:
    """Best proper placement per fragment: fewest summed mismatches, then
    contig_idx, leftmost position; ``unique`` tells whether no other proper
    placement has the same mismatch sum."""
    c = cands.filter(F.col("mate").isin(1, 2)).withColumn("frag", F.floor(F.col("ordinal") / 2))
    one = c.filter(F.col("mate") == 1).select(
        "file", "frag", "contig_idx", "contig",
        F.col("pos").alias("p1"), F.col("reverse").alias("r1"), F.col("mismatches").alias("m1"),
        F.col("length").alias("l1"), F.floor(F.col("pos") / max_insert).alias("bin"),
    )
    two = c.filter(F.col("mate") == 2).select(
        "file", "frag", "contig_idx",
        F.col("pos").alias("p2"), F.col("reverse").alias("r2"), F.col("mismatches").alias("m2"),
        F.col("length").alias("l2"),
        F.explode(F.array(*[F.floor(F.col("pos") / max_insert) + d for d in (-1, 0, 1)])).alias("bin"),
    )
    pairs = one.join(two.hint("merge"), ["file", "frag", "contig_idx", "bin"], "inner")
    fwd_pos = F.when(F.col("r1"), F.col("p2")).otherwise(F.col("p1"))
    rev_pos = F.when(F.col("r1"), F.col("p1")).otherwise(F.col("p2"))
    left = F.least("p1", "p2")
    right_end = F.greatest(F.col("p1") + F.col("l1") - 1, F.col("p2") + F.col("l2") - 1)
    proper = pairs.filter(
        (F.col("r1") != F.col("r2")) & (fwd_pos <= rev_pos) & (right_end - left + 1 <= max_insert)
    ).select(
        "file", "frag", (F.col("m1") + F.col("m2")).alias("mm"),
        F.struct(
            "contig_idx", left.alias("left"), "p1", "r1", "p2", "r2", "contig",
            "m1", "m2",
        ).alias("pl"),
    )
    per_sum = proper.groupBy("file", "frag", "mm").agg(F.count(F.lit(1)).alias("n"), F.min("pl").alias("pl"))
    best = per_sum.groupBy("file", "frag").agg(F.min(F.struct("mm", "n", "pl")).alias("b"))
    return best.select("file", "frag", F.col("b.pl").alias("pl"), (F.col("b.n") == 1).alias("unique"))


def search_pairs(reads: DataFrame, idx: align.SeedIndex, max_insert: int = DEFAULT_MAX_INSERT) -> tuple[DataFrame, DataFrame]:
    """The nearest placements of all reads (see :func:`strandline.operators.align.nearest`)
    and the best proper placement of every fragment that has one."""
    spark = reads.sparkSession
    near = align.nearest(reads, idx)
    out = fresh_output(spark, "pairs")
    write_table(proper_placements(near, max_insert), f"{out}/near")
    pairs = spark.read.parquet(f"{out}/near")
    frag = ["file", "frag"]
    fewest = [F.min(F.when(F.col("mate") == m, F.col("mismatches"))) for m in (1, 2)]
    both = near.groupBy("file", F.floor(F.col("ordinal") / 2).alias("frag")).agg((fewest[0] + fewest[1]).alias("fewest"), F.min("complete").alias("complete"))
    # A pair may hold a worse placement of the mate whose candidates are all known.
    settled = F.coalesce(F.col("pl.m1") + F.col("pl.m2") == F.col("fewest"), F.lit(False))
    unsettled = both.filter("fewest is not null and not complete").join(pairs.hint("merge"), frag, "left").filter(~settled)
    write_table(unsettled.select(*frag), f"{out}/unsettled")
    unsettled = spark.read.parquet(f"{out}/unsettled").hint("merge")
    rest = reads.withColumn("frag", F.floor(F.col("ordinal") / 2)).join(unsettled, frag, "left_semi")
    write_table(rest.select("file", "ordinal", "name", "mate", "seq"), f"{out}/rest")
    write_table(align.candidates(spark.read.parquet(f"{out}/rest"), idx), f"{out}/candidates")
    more = proper_placements(spark.read.parquet(f"{out}/candidates"), max_insert)
    pairs = pairs.join(unsettled, frag, "left_anti")
    return near, pairs.unionByName(more)


def pair_alignments(placed: DataFrame, cands: DataFrame, max_insert: int = DEFAULT_MAX_INSERT) -> DataFrame:
    """:func:`paired_records` of reads whose candidates are all known."""
    return paired_records(placed, proper_placements(cands, max_insert))


def paired_records(placed: DataFrame, best: DataFrame) -> DataFrame:
    """SAM-style records for typed reads.

    ``placed`` is the best placement per read (see
    :func:`strandline.operators.align.best_placements`), ``best`` the best proper
    placement per fragment. Paired mates take the best proper placement when there is
    one, else each keeps its own best. Flags carry 1, 64/128, 2 (proper),
    4/8 (unmapped self/mate) and 16/32 (reverse self/mate); mate fields
    mirror the other mate; ``tlen`` is the signed span when both mates are on
    one contig. An unmapped mate takes its partner's contig and position.
    Reverse-strand records store the reverse-complemented sequence and the
    reversed qualities, as SAM does.
    """
    p = placed.withColumn("frag", F.floor(F.col("ordinal") / 2)).join(best.hint("merge"), ["file", "frag"], "left")
    is_pair = F.col("mate").isin(1, 2)
    use_proper = is_pair & F.col("pl").isNotNull()
    mine = F.when(F.col("mate") == 1, F.struct(F.col("pl.p1").alias("pos"), F.col("pl.r1").alias("reverse"))).otherwise(
        F.struct(F.col("pl.p2").alias("pos"), F.col("pl.r2").alias("reverse"))
    )
    own = F.when(
        use_proper,
        F.struct(
            F.col("pl.contig").alias("contig"), F.col("pl.contig_idx").alias("contig_idx"), mine["pos"].alias("pos"),
            mine["reverse"].alias("reverse"), F.when(F.col("unique"), 60).otherwise(0).alias("mapq"),
        ),
    ).otherwise(
        F.when(
            F.col("pos").isNotNull(),
            F.struct(
                F.col("contig").alias("contig"), F.col("contig_idx").alias("contig_idx"), F.col("pos").alias("pos"),
                F.col("reverse").alias("reverse"), F.col("mapq").alias("mapq"),
            ),
        )
    )
    p = p.select("file", "frag", "name", "mate", "seq", "qual", use_proper.alias("proper"), own.alias("own"))
    frag = Window.partitionBy("file", "frag")
    m1 = F.max(F.when(F.col("mate") == 1, F.struct(F.lit(True).alias("present"), F.col("own").alias("own")))).over(frag)
    m2 = F.max(F.when(F.col("mate") == 2, F.struct(F.lit(True).alias("present"), F.col("own").alias("own")))).over(frag)
    p = p.withColumn("other", F.when(F.col("mate") == 1, m2["own"]).when(F.col("mate") == 2, m1["own"]))
    mapped = F.col("own").isNotNull()
    mate_mapped = F.col("other").isNotNull()
    paired = F.col("mate").isin(1, 2)
    flag = (
        F.when(paired, 1).otherwise(0)
        + F.when(F.col("mate") == 1, 64).otherwise(0)
        + F.when(F.col("mate") == 2, 128).otherwise(0)
        + F.when(paired & F.col("proper"), 2).otherwise(0)
        + F.when(~mapped, 4).otherwise(0)
        + F.when(paired & ~mate_mapped, 8).otherwise(0)
        + F.when(mapped & F.col("own.reverse"), 16).otherwise(0)
        + F.when(paired & mate_mapped & F.col("other.reverse"), 32).otherwise(0)
    )
    # where a read is unmapped it sits at its mate's place, and vice versa
    where = F.coalesce(F.col("own"), F.when(paired, F.col("other")))
    mate_where = F.when(paired, F.coalesce(F.col("other"), F.col("own")))
    length = F.length("seq")
    own_end = F.col("own.pos") + length - 1
    same_contig = mapped & mate_mapped & (F.col("own.contig_idx") == F.col("other.contig_idx"))
    p = p.withColumn("mate_len", F.sum(F.length("seq")).over(frag) - length)
    other_end = F.col("other.pos") + F.col("mate_len") - 1
    span = F.greatest(own_end, other_end) - F.least(F.col("own.pos"), F.col("other.pos")) + 1
    leftmost = (F.col("own.pos") < F.col("other.pos")) | ((F.col("own.pos") == F.col("other.pos")) & (F.col("mate") == 1))
    tlen = F.when(same_contig, F.when(leftmost, span).otherwise(-span)).otherwise(F.lit(0))
    rev = mapped & F.col("own.reverse")
    return p.select(
        "name",
        flag.cast("int").alias("flag"),
        where["contig"].alias("contig"),
        where["pos"].cast("long").alias("pos"),
        F.when(mapped, F.col("own.mapq")).otherwise(0).cast("int").alias("mapq"),
        F.when(mapped, F.concat(length.cast("string"), F.lit("M"))).alias("cigar"),
        mate_where["contig"].alias("mate_contig"),
        mate_where["pos"].cast("long").alias("mate_pos"),
        tlen.cast("long").alias("tlen"),
        F.when(rev, reverse_complement(F.upper("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
    )


def single_alignments(placed: DataFrame) -> DataFrame:
    """SAM-style records of reads that have no mates: ``placed`` is the best
    placement per read. An unplaced read carries flag 4."""
    rev = F.coalesce("reverse", F.lit(False))
    return placed.select(
        "name",
        F.when(F.col("pos").isNull(), 4).when(rev, 16).otherwise(0).cast("int").alias("flag"),
        "contig",
        F.col("pos").cast("long").alias("pos"),
        F.when(F.col("pos").isNull(), 0).otherwise(F.col("mapq")).cast("int").alias("mapq"),
        "cigar",
        F.lit(None).cast("string").alias("mate_contig"),
        F.lit(None).cast("long").alias("mate_pos"),
        F.lit(0).cast("long").alias("tlen"),
        F.when(rev, reverse_complement(F.upper("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"),
    )
