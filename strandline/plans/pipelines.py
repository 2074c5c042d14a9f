"""End-to-end jobs: aligned input to region outputs, FASTQ to region
outputs, align-only routing and the merges of region outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import cut_lineage, fresh_output, load, refuse_existing
from strandline.operators import clean, duplicates, filters, qualities, regions, stats
from strandline.operators.ranking import rank_within
from strandline.sinks import regions as region_sink
from strandline.sinks.bam import write_bam
from strandline.sinks.text import write_table
from strandline.sources.bam import read_bam
from strandline.sources.read_groups import parse_read_groups

PREPARED_COLUMNS = region_sink.REGION_RECORD_COLUMNS


@dataclass
class Prepared:
    """A prepared, routed and sorted record set with its side outputs."""

    records: DataFrame
    plan: DataFrame
    quarantine: DataFrame
    duplicate_metrics: DataFrame
    read_stats: DataFrame


def plan_for(contigs: DataFrame, target: int, targets: DataFrame | None = None) -> DataFrame:
    """Tiles for ``target`` regions, or one region per capture target."""
    if targets is not None:
        return regions.regions_from_targets(targets, contigs)
    return regions.tile_genome(contigs, target)


def prepare_alignments(
    aln: DataFrame,
    contigs: DataFrame,
    read_groups: DataFrame,
    plan: DataFrame,
    keep_split: bool = True,
    columns: list[str] = PREPARED_COLUMNS,
) -> Prepared:
    """Filter pairs, fix quality encodings per read group (quarantining
    records that cannot convert), clean contig overhangs, mark duplicates
    once over all kept records, then route to regions.

    The only shuffles of full records are the duplicate-marking window by
    read name and the final range partitioning by region; dictionary, plan,
    read groups and encodings travel as size-checked broadcasts.
    """
    parsed_rg = parse_read_groups(read_groups)
    encodings = qualities.detected_encodings(aln)
    kept = filters.filter_pairs(aln, contigs, keep_split)
    rejects = qualities.fix_quality_rejects(kept, encodings)
    fixed = qualities.fix_qualities(kept, encodings)
    cleaned = clean.clean_alignments(fixed, contigs)
    marked, metrics = duplicates.mark_duplicates_with_metrics(cleaned, parsed_rg, persist=True)
    routed = regions.route_pairs(marked, plan, contigs)
    counters = stats.read_stats(aln, contigs, plan, keep_split)
    return Prepared(routed.select(*columns), plan, rejects, metrics, counters)


def write_prepared(prep: Prepared, contigs: DataFrame, read_groups: DataFrame | None, path: str, fresh: bool = True) -> DataFrame:
    """Write region outputs plus the plan, quarantine, metrics and counters
    under ``path``; returns the records read back. With ``fresh`` (the
    default) ``path`` must not exist; otherwise each part's own folder must
    not exist."""
    spark = prep.records.sparkSession
    if fresh:
        refuse_existing(spark, path)
    out = region_sink.write_region_files(prep.records, contigs, f"{path}/regions", read_groups)
    write_table(prep.plan, f"{path}/region_plan")
    write_table(prep.quarantine, f"{path}/quarantine")
    write_table(prep.duplicate_metrics, f"{path}/duplicate_metrics")
    write_table(prep.read_stats, f"{path}/read_stats")
    duplicates.release_cached()
    return out


def _target(spark, folder, target):
    if target is not None:
        return int(target)
    from strandline.plans.region_jobs import auto_target

    return auto_target(load(spark, folder, "reads"), load(spark, folder, "contigs"))


def bam_to_region_alignments(
    spark: SparkSession,
    folder: str,
    target: int | None = None,
    keep_split: bool = True,
    use_targets: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Aligned-input job: prepare alignments and write them sorted, one
    output per non-empty region. Returns the written records, read back."""
    contigs = load(spark, folder, "contigs")
    rg = load(spark, folder, "read_groups")
    out = output or fresh_output(spark, "bam-regions")
    refuse_existing(spark, out)
    plan = plan_for(contigs, _target(spark, folder, target), load(spark, folder, "targets") if use_targets else None)
    prep = prepare_alignments(load(spark, folder, "alignments"), contigs, rg, plan, keep_split)
    return write_prepared(prep, contigs, rg, out).select(*PREPARED_COLUMNS)


def write_region_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared records written as one sorted output per region; fails before
    any work when the output exists."""
    path = output or fresh_output(spark, "regions")
    refuse_existing(spark, path)
    contigs = load(spark, folder, "contigs")
    rg = load(spark, folder, "read_groups")
    plan = plan_for(contigs, _target(spark, folder, None))
    prep = prepare_alignments(load(spark, folder, "alignments"), contigs, rg, plan)
    out = region_sink.write_region_files(prep.records, contigs, path, rg)
    duplicates.release_cached()
    return out


def region_bam_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared records written as one sorted BAM file per region that has any.
    Records that BAM can't hold are written to ``<output>/unfit``, the files to
    ``<output>/regions``. Returns the records read back."""
    out = output or fresh_output(spark, "region-bam")
    refuse_existing(spark, out)
    contigs, groups = load(spark, folder, "contigs"), load(spark, folder, "read_groups")
    plan = plan_for(contigs, _target(spark, folder, None))
    records = prepare_alignments(load(spark, folder, "alignments"), contigs, groups, plan, columns=[*PREPARED_COLUMNS, "tags"]).records
    # The region of each record must not be found again for every step.
    records = cut_lineage(records)
    duplicates.release_cached()
    write_table(write_bam(records, contigs, groups, f"{out}/regions", "region_id"), f"{out}/unfit")
    region = F.regexp_extract("file", r"region_id=(\d+)\.bam$", 1).cast("int")
    found = read_bam(spark, f"{out}/regions/*.bam").records
    return found.select(region.alias("region_id"), *(c for c in found.columns if c != "file"))


def merge_region_outputs(records: DataFrame, distinct: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Region outputs merged back into one coordinate-sorted set ranked from
    1 by (contig_idx, pos); with ``distinct`` the copies routing made (and
    exact input repeats) collapse to one row. With ``columns`` only these are sorted
    and returned; they must hold contig_idx and pos."""
    cols = [c for c in PREPARED_COLUMNS if c != "region_id"]
    rows = records.select(*cols)
    if distinct:
        rows = rows.dropDuplicates(cols)
    return rank_within(rows.select(*(columns or cols)), [], [F.col("contig_idx").asc_nulls_last(), "pos"])


def merge_alignments(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """The aligned-input job's region outputs merged into one sorted set."""
    columns = ["contig_idx", "pos", "name", "flag", "cigar"]
    return merge_region_outputs(bam_to_region_alignments(spark, folder), distinct, columns).select("rank", *columns)
