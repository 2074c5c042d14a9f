"""Jobs that start from raw reads: alignment, pairing and the FASTQ-input
and align-only runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import cut_lineage, fresh_output, load, refuse_existing
from strandline.operators import align, duplicates, filters, gapped, pairing, qualities, regions, stats
from strandline.plans import pipelines
from strandline.sinks.text import write_table
from strandline.sources.dictionary import attach_index
from strandline.sources.fastq import fastq_quarantine, ingest_fastq, stored_reads
from strandline.sources.read_groups import parse_read_groups, read_group_row


def _searched(spark, folder, reads, max_insert=pairing.DEFAULT_MAX_INSERT):
    """Nearest placements, best proper pairs and the tallies of short reads."""
    idx = align.SeedIndex(load(spark, folder, "genome"), load(spark, folder, "contigs"), reads)
    return *pairing.search_pairs(reads, idx, max_insert), align.short_tallies(reads, idx)


def align_reads(spark: SparkSession, folder: str, max_mismatches: int = align.DEFAULT_MISMATCHES) -> DataFrame:
    """Best ungapped placement of every valid read."""
    reads = stored_reads(ingest_fastq(load(spark, folder, "reads")))
    best = align.align_reads(reads, load(spark, folder, "genome"), load(spark, folder, "contigs"), max_mismatches)
    return best.select("file", "ordinal", "name", "mate", "contig", "pos", "reverse", "mismatches", "mapq", "cigar")


def align_gapped(spark: SparkSession, folder: str, max_loss: int = gapped.DEFAULT_LOSS) -> DataFrame:
    """Place every valid read: without gaps where that is possible, else with short
    insertions and deletions."""
    reads = stored_reads(ingest_fastq(load(spark, folder, "reads")))
    genome, contigs = load(spark, folder, "genome"), load(spark, folder, "contigs")
    best = cut_lineage(align.align_reads(reads, genome, contigs))
    columns = ["contig", "pos", "reverse", "mapq", "cigar"]
    rest = best.where("pos is null").select(*reads.columns)
    found = gapped.align_gapped(rest, genome, contigs, max_loss).select("file", "ordinal", F.struct(*columns).alias("gapped"))
    out = best.join(found, ["file", "ordinal"], "left")
    return out.select("file", "ordinal", "name", "mate", *(F.coalesce(F.col(f"gapped.{c}"), c).alias(c) for c in columns))


def aligned_records(reads: DataFrame, near: DataFrame, pairs: DataFrame, short: DataFrame | None = None) -> DataFrame:
    """SAM-style records of typed reads from their nearest placements and best proper
    pairs. Reads in ``short`` (see :func:`strandline.operators.align.short_tallies`) keep
    their own best place, wherever their mate is."""
    return pairing.paired_records(align.best_placements(reads, near, short), pairs)


def pair_alignments(spark: SparkSession, folder: str, max_insert: int = pairing.DEFAULT_MAX_INSERT) -> DataFrame:
    """Mate-consistent placements with SAM flags and mate fields."""
    reads = stored_reads(ingest_fastq(load(spark, folder, "reads")))
    found = _searched(spark, folder, reads, max_insert)
    return aligned_records(reads, *found).select(*pairing.ALIGNED_COLUMNS)


def phred33_reads(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed reads with Phred+64 files (detected per file from all their
    records) converted to Phred+33, and the reads that cannot convert."""
    enc = qualities.detected_encodings(reads, by="file")
    return qualities.fix_qualities(reads, enc, by="file"), qualities.fix_quality_rejects(reads, enc, by="file")


def with_rejects(reads33: DataFrame, rejects: DataFrame) -> DataFrame:
    """All valid reads, those that can't convert without their qualities. They
    take part in pairing, so that their mates get the right flags, and leave
    afterwards."""
    return reads33.unionByName(rejects.select(*reads33.columns).withColumn("qual", F.lit(None).cast("string")))


def aligned_run(spark: SparkSession, folder: str, group: str, out: str) -> DataFrame:
    """Paired records of all valid reads, in read group ``group``. They are written
    to ``<out>/aligned``, so that later steps never align again. Malformed and
    unconvertible reads are written beside them."""
    raw = load(spark, folder, "reads")
    reads = stored_reads(ingest_fastq(raw))
    found = _searched(spark, folder, reads)
    reads33, rejects = phred33_reads(reads)
    write_table(rejects, f"{out}/quality_rejects")
    write_table(fastq_quarantine(raw), f"{out}/fastq_quarantine")
    recs = aligned_records(with_rejects(reads33, rejects), *found).where("qual is not null")
    no_tags = F.array().cast("array<struct<tag:string,type:string,value:string>>")
    write_table(recs.withColumns({"read_group": F.lit(group), "tags": no_tags}), f"{out}/aligned")
    return spark.read.parquet(f"{out}/aligned")


def fastq_to_region_alignments(
    spark: SparkSession,
    folder: str,
    target: int | None = None,
    keep_split: bool = True,
    read_group: dict | None = None,
    output: str | None = None,
) -> DataFrame:
    """Default run: ingest FASTQ, align and pair, stamp the read group,
    prepare and write one sorted output per non-empty region. Malformed and
    unconvertible reads, the region plan, counters and metrics are written beside it."""
    rg = {"id": "GROUP1", "library": "LIB1", "platform": "ILLUMINA", "unit": "UNIT1", "sample": "SAMPLE1"}
    rg.update(read_group or {})
    out = output or fresh_output(spark, "fastq-regions")
    refuse_existing(spark, out)
    contigs = load(spark, folder, "contigs")
    recs = aligned_run(spark, folder, rg["id"], out)
    rg_table = read_group_row(spark, **rg)
    tgt = target if target is not None else pipelines._target(spark, folder, None)
    plan = pipelines.plan_for(contigs, int(tgt))
    prep = pipelines.prepare_alignments(recs, contigs, rg_table, plan, keep_split)
    written = pipelines.write_prepared(prep, contigs, rg_table, out, fresh=False)
    write_table(rg_table, f"{out}/read_groups")
    return written.select(*pipelines.PREPARED_COLUMNS)


def single_end_to_regions(
    spark: SparkSession,
    folder: str,
    target: int | None = None,
    read_group: dict | None = None,
    output: str | None = None,
) -> DataFrame:
    """Single-end run: every valid read is aligned on its own, duplicate-marked
    as a fragment and written to the regions that its ends reach. Malformed and
    unconvertible reads, the region plan, metrics and counts of input, unplaced
    and unrouted reads are written beside it."""
    out = output or fresh_output(spark, "single-end-regions")
    refuse_existing(spark, out)
    raw = load(spark, folder, "reads")
    contigs = load(spark, folder, "contigs")
    rg_table = read_group_row(spark, **(read_group or {}))
    group = rg_table.first()["id"]
    reads, rejects = phred33_reads(stored_reads(ingest_fastq(raw)))
    placed = align.align_reads(stored_reads(reads), load(spark, folder, "genome"), contigs)
    write_table(pairing.single_alignments(placed).withColumn("read_group", F.lit(group)), f"{out}/aligned")
    recs = spark.read.parquet(f"{out}/aligned")
    plan = pipelines.plan_for(contigs, pipelines._target(spark, folder, target))
    marked, metrics = duplicates.mark_duplicates_with_metrics(filters.drop_unmapped(recs), parse_read_groups(rg_table), persist=True)
    routed = regions.route_reads(attach_index(marked, contigs, "contig", "contig_idx"), plan, contigs)
    counts = stats.single_read_counts(recs, contigs, plan)
    prep = pipelines.Prepared(routed.select(*pipelines.PREPARED_COLUMNS), plan, rejects, metrics, counts)
    written = pipelines.write_prepared(prep, contigs, rg_table, out, fresh=False)
    write_table(fastq_quarantine(raw), f"{out}/fastq_quarantine")
    return written


ALIGN_ONLY_COLUMNS = ["region_id", "contig_idx", "pos", "name", "flag", "contig", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual"]


def align_only_routed(
    spark: SparkSession,
    folder: str,
    target: int | None = None,
    keep_split: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Align-only run: align, drop unmapped and disallowed pairs, route to
    regions and write the routed rows as a plain table (no sorting or
    preparation); the run's counters are written beside it."""
    out = output or fresh_output(spark, "align-only")
    refuse_existing(spark, out)
    contigs = load(spark, folder, "contigs")
    reads = stored_reads(ingest_fastq(load(spark, folder, "reads")))
    found = _searched(spark, folder, reads)
    write_table(aligned_records(reads, *found), f"{out}/aligned")
    recs = spark.read.parquet(f"{out}/aligned")
    tgt = target if target is not None else pipelines._target(spark, folder, None)
    plan = regions.tile_genome(contigs, int(tgt))
    kept = filters.filter_pairs(recs, contigs, keep_split)
    routed = regions.route_pairs(kept, plan, contigs).select(*ALIGN_ONLY_COLUMNS)
    write_table(routed, f"{out}/routed")
    write_table(stats.read_stats(recs, contigs, plan, keep_split), f"{out}/read_stats")
    return spark.read.parquet(f"{out}/routed")


def prepare_run(spark: SparkSession, folder: str, mode: str = "paired", **options) -> DataFrame:
    """Start a run by its kind of input: ``paired`` or ``single`` FASTQ reads,
    ``aligned`` records, or ``align_only``. Options are those of the run."""
    runs = {
        "paired": fastq_to_region_alignments,
        "single": single_end_to_regions,
        "aligned": pipelines.bam_to_region_alignments,
        "align_only": align_only_routed,
    }
    if mode not in runs:
        raise ValueError(f"mode must be one of {', '.join(runs)}, not {mode!r}")
    return runs[mode](spark, folder, **options)
