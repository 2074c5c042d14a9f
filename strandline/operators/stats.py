"""Run counters and census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.flags import ALL_BITS, UNMAPPED, has_flag
from strandline.operators.filters import pair_filter_condition, rebind_contigs
from strandline.operators.regions import region_ids


def read_stats(aln: DataFrame, contigs: DataFrame, plan: DataFrame, keep_split: bool = True) -> DataFrame:
    """One row: ``input, kept, unmapped, dropped_split, routed, unrouted``.

    Computed in one scan with a broadcast plan lookup, so counting costs no
    shuffle of records; ``input = kept + unmapped + dropped_split``.
    """
    r = region_ids(rebind_contigs(aln, contigs), plan, True, contigs)
    kept = pair_filter_condition(keep_split)
    n_ids = F.size("region_ids")
    return r.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(kept).alias("kept"),
        F.count_if(has_flag("flag", UNMAPPED)).alias("unmapped"),
        F.sum(F.when(kept, n_ids).otherwise(0)).cast("long").alias("routed"),
        F.count_if(kept & (n_ids == 0)).alias("unrouted"),
    ).select(
        "input", "kept", "unmapped",
        (F.col("input") - F.col("unmapped") - F.col("kept")).alias("dropped_split"),
        F.coalesce(F.col("routed"), F.lit(0).cast("long")).alias("routed"),
        "unrouted",
    )


def pair_filter_counts(aln: DataFrame, contigs: DataFrame, keep_split: bool = True) -> DataFrame:
    """One row: ``input, kept, unmapped, dropped_split`` of the pair filter."""
    return rebind_contigs(aln, contigs).agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(pair_filter_condition(keep_split)).alias("kept"),
        F.count_if(has_flag("flag", UNMAPPED)).alias("unmapped"),
    ).withColumn("dropped_split", F.col("input") - F.col("unmapped") - F.col("kept"))


def single_read_counts(aln: DataFrame, contigs: DataFrame, plan: DataFrame) -> DataFrame:
    """One row: ``input, unmapped, unrouted`` of single-end routing; a mapped
    record is unrouted when neither of its ends lies in a region."""
    ids = region_ids(aln, plan, False, contigs)
    unmapped = has_flag("flag", UNMAPPED)
    return ids.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(unmapped).alias("unmapped"),
        F.count_if(~unmapped & (F.coalesce(F.size("region_ids"), F.lit(0)) <= 0)).alias("unrouted"),
    )


def flag_census(aln: DataFrame, by: str = "read_group") -> DataFrame:
    """Per group and each of the 12 SAM flag bits: records carrying the bit
    (0 reported) and all records of the group."""
    sums = [F.count_if(has_flag("flag", b)).alias(f"b{b}") for b in ALL_BITS]
    per = aln.groupBy(by).agg(F.count(F.lit(1)).alias("total"), *sums)
    stacked = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.col(f"b{b}").alias("records")) for b in ALL_BITS]))
    return per.select(by, "total", stacked.alias("x")).select(by, "x.bit", "x.records", "total")


def estimate_coverage(reads: DataFrame, contigs: DataFrame) -> DataFrame:
    """``bases, genome, coverage, target``: sequenced bases over genome size,
    and the default region count ``floor(25.2 * max(1, coverage))``. The
    genome size comes from the (small) dictionary."""
    genome = int(contigs.agg(F.sum("length")).first()[0] or 0)
    bases = reads.agg(F.coalesce(F.sum(F.length("seq")), F.lit(0)).cast("long").alias("bases"))
    coverage = F.try_divide(F.col("bases").cast("double"), F.lit(genome))
    return bases.select(
        "bases",
        F.lit(genome).cast("long").alias("genome"),
        coverage.alias("coverage"),
        F.floor(F.lit(25.2) * F.greatest(F.lit(1.0), F.coalesce(coverage, F.lit(0.0)))).cast("int").alias("target"),
    )
