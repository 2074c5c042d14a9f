"""Variant-call shards: sorting, best call per locus and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.range_join import overlap_join
from strandline.operators.ranking import rank_within
from strandline.sources.dictionary import attach_index


def sort_key() -> list:
    """Dictionary order (unknown contigs last, by name), then position, REF,
    ALT joined by ',', shard; rows equal in all of these put the higher QUAL
    first."""
    return [
        F.col("contig_idx").asc_nulls_last(),
        F.col("contig").asc(),
        F.col("pos").asc(),
        F.col("ref").asc(),
        F.array_join("alt", ",").asc(),
        F.col("shard").asc(),
        F.col("qual").desc_nulls_last(),
    ]


def sort_variants(variants: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every row with ``contig_idx`` and a global ``rank`` in sort order. The
    rank is computed over range partitions, not in a single task."""
    v = attach_index(variants, contigs, "contig", "contig_idx")
    return rank_within(v, [], sort_key())


def best_variants(variants: DataFrame) -> DataFrame:
    """One row per (contig, pos): the highest QUAL (null lowest), ties to the
    smallest REF, then ALT joined by ',', then shard; exact repeats count
    once. A ``max(struct)`` aggregation combines map-side, so a locus called
    in many shards costs one row per task in the shuffle."""
    cols = variants.columns
    # The smallest key is the best call: a present QUAL first, then the
    # highest QUAL (negated), then the smallest REF, ALT text and shard.
    key = F.struct(
        (~F.col("qual").isNotNull()).alias("no_q"),
        (-F.coalesce(F.col("qual"), F.lit(0.0))).alias("nq"),
        F.col("ref").alias("ref"),
        F.array_join("alt", ",").alias("alt_text"),
        F.col("shard").alias("shard"),
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    best = variants.groupBy("contig", "pos").agg(F.min(key).alias("b"))
    return best.select("b.row.*")


def merge_variants(variants: DataFrame, contigs: DataFrame, report_all: bool = False) -> DataFrame:
    """Combined call set in sort order with a global ``rank``: every row when
    ``report_all``, else the best call per locus."""
    chosen = variants if report_all else best_variants(variants)
    return sort_variants(chosen, contigs)


def annotate_variants(calls: DataFrame, known_sites: DataFrame, exons: DataFrame) -> DataFrame:
    """Add ``known_ids`` and ``genes`` to calls of distinct (contig, pos).

    A known site matches with the same contig, position and REF and at least
    one ALT in common, whatever the case; a gene matches when one of its exons,
    on either strand, shares a base with the call's REF. Both arrays are sorted,
    and empty when nothing matches. Every call stays.
    """
    locus = ["contig", "pos"]
    upper = lambda alleles: F.transform(alleles, F.upper)
    alleles = calls.select(*locus, F.upper("ref").alias("ref"), upper("alt").alias("alt"))
    known = known_sites.filter("id is not null").select(*locus, F.upper("ref").alias("ref"), upper("alt").alias("known_alt"), "id")
    known = alleles.join(known, [*locus, "ref"]).filter(F.arrays_overlap("alt", "known_alt"))
    known = known.groupBy(*locus).agg(F.array_sort(F.collect_set("id")).alias("known_ids"))

    spans = calls.filter(F.length("ref") > 0).select(*locus, (F.col("pos") + F.length("ref") - 1).alias("last"))
    exons = exons.select("contig", F.col("start").alias("e_start"), F.col("end").alias("e_end"), "gene_id").distinct()
    genes = overlap_join(spans, exons, ["contig"], ("pos", "last"), ("e_start", "e_end"))
    genes = genes.groupBy(*locus).agg(F.array_sort(F.collect_set("gene_id")).alias("genes"))

    none = F.array().cast("array<string>")
    found = calls.join(known, locus, "left").join(genes, locus, "left")
    return found.select(*calls.columns, *(F.coalesce(c, none).alias(c) for c in ("known_ids", "genes")))
