"""Jobs that need the genome under each aligned base: variant calls and
recalibrated qualities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import cut_lineage, fresh_output, load, refuse_existing
from strandline.operators import calling, clean, duplicates, filters, qualities, stats
from strandline.plans import align_jobs, pipelines
from strandline.sinks.text import write_beside, write_table
from strandline.sources.dictionary import attach_index
from strandline.sources.read_groups import parse_read_groups, read_group_row

RECORD_COLUMNS = ["name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual", "read_group"]


def prepared(aln: DataFrame, contigs: DataFrame, groups: DataFrame) -> DataFrame:
    """Aligned records with usable pairs, Phred+33 qualities, clipped contig ends
    and marked duplicates. ``groups`` are parsed read groups."""
    kept = filters.filter_pairs(aln, contigs)
    fixed = qualities.fix_qualities(kept, qualities.detected_encodings(aln))
    return duplicates.mark_duplicates(clean.clean_alignments(fixed, contigs), groups)


def prepared_records(spark: SparkSession, folder: str) -> DataFrame:
    """The table of alignments, prepared."""
    return prepared(load(spark, folder, "alignments"), load(spark, folder, "contigs"), parse_read_groups(load(spark, folder, "read_groups")))


def call_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Single-base variants of every sample, with genotype and quality."""
    groups = parse_read_groups(load(spark, folder, "read_groups"))
    return calling.call_variants(prepared_records(spark, folder), groups, load(spark, folder, "genome"))


def recalibrate_qualities(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All prepared records with recalibrated qualities. The table behind them is
    written to ``<output>/recalibration``."""
    records = prepared_records(spark, folder)
    table = cut_lineage(calling.recalibration_table(records, load(spark, folder, "genome"), load(spark, folder, "known_sites")))
    write_beside(table, output, "recalibration")
    return calling.recalibrate_qualities(records, table).select(*RECORD_COLUMNS)


def call_lines(calls: DataFrame, contigs: DataFrame, sample: str) -> DataFrame:
    """The calls of one sample as VCF lines, in the order of the dictionary."""
    spark = calls.sparkSession
    first = ["##fileformat=VCFv4.2", '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">', '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Reads with each allele">']
    first += ['##INFO=<ID=DP,Number=1,Type=Integer,Description="Reads that cover the place">']
    titles = "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", sample])
    header = spark.createDataFrame([(0, i, x) for i, x in enumerate(first)] + [(2, 0, titles)], "part int, contig_idx int, line string")
    names = contigs.select(F.lit(1).alias("part"), "contig_idx", F.format_string("##contig=<ID=%s,length=%d>", "contig", "length").alias("line"))
    alleles = F.concat_ws(",", F.col("depth") - F.col("alt_depth"), "alt_depth")
    fields = ["contig", "pos", F.lit("."), "ref", "alt", F.format_string("%.2f", "qual"), F.lit("."), F.concat(F.lit("DP="), "depth"), F.lit("GT:AD"), F.concat_ws(":", "genotype", alleles)]
    rows = attach_index(calls, contigs, "contig", "contig_idx").select(F.lit(3).alias("part"), "contig_idx", F.concat_ws("\t", *fields).alias("line"), "pos")
    whole = header.union(names).withColumn("pos", F.lit(0).cast("long")).union(rows)
    return whole.orderBy("part", "contig_idx", "pos").select("line")


def fastq_to_variants(spark: SparkSession, folder: str, read_group: dict | None = None, output: str | None = None) -> DataFrame:
    """From raw reads to the sample's single-base variants.

    Reads are aligned and prepared as for the region outputs, but as a whole: no
    region border hides a call or counts a record twice. Their qualities are
    recalibrated before variants are called. ``output`` gets the calls as VCF text
    (``variants``), the recalibration table, counters and rejected reads."""
    out = output or fresh_output(spark, "variants")
    refuse_existing(spark, out)
    groups = read_group_row(spark, **(read_group or {}))
    group = groups.first()
    contigs, genome = load(spark, folder, "contigs"), load(spark, folder, "genome")
    aligned = align_jobs.aligned_run(spark, folder, group["id"], out)
    write_table(stats.read_stats(aligned, contigs, pipelines.plan_for(contigs, pipelines._target(spark, folder, None)), True), f"{out}/read_stats")
    records = prepared(aligned, contigs, parse_read_groups(groups))
    write_table(calling.recalibration_table(records, genome, load(spark, folder, "known_sites")), f"{out}/recalibration")
    records = calling.recalibrate_qualities(records, spark.read.parquet(f"{out}/recalibration"))
    calls = cut_lineage(calling.call_variants(records, parse_read_groups(groups), genome))
    call_lines(calls, contigs, group["sample"]).write.text(f"{out}/variants")
    return calls
