"""Each job equals its DuckDB statement over the same tables."""

import pytest

from strandline.plans import read_jobs, record_jobs, reference_jobs, region_jobs, shard_jobs
from tests.helpers import duck, rows, sql_rows

CASES = [
    (region_jobs.region_load, region_jobs.REGION_LOAD_SQL),
    (region_jobs.tile_genome, region_jobs.TILE_GENOME_SQL),
    (region_jobs.route_pairs, region_jobs.ROUTE_PAIRS_SQL),
    (reference_jobs.load_contig_dictionary, reference_jobs.LOAD_CONTIG_DICTIONARY_SQL),
    (reference_jobs.load_targets, reference_jobs.LOAD_TARGETS_SQL),
    (reference_jobs.load_gene_models, reference_jobs.LOAD_GENE_MODELS_SQL),
    (reference_jobs.load_junctions, reference_jobs.LOAD_JUNCTIONS_SQL),
    (reference_jobs.locus_keys, reference_jobs.LOCUS_KEYS_SQL),
    (record_jobs.drop_unmapped, record_jobs.DROP_UNMAPPED_SQL),
    (record_jobs.filter_pairs, record_jobs.FILTER_PAIRS_SQL),
    (record_jobs.rebind_contigs, record_jobs.REBIND_CONTIGS_SQL),
    (record_jobs.alignment_ends, record_jobs.ALIGNMENT_ENDS_SQL),
    (record_jobs.flag_census, record_jobs.FLAG_CENSUS_SQL),
    (record_jobs.detect_quality_encoding, record_jobs.DETECT_QUALITY_ENCODING_SQL),
    (record_jobs.covered_intervals, record_jobs.COVERED_INTERVALS_SQL),
    (shard_jobs.sort_variants, shard_jobs.SORT_VARIANTS_SQL),
    (shard_jobs.best_variants, shard_jobs.BEST_VARIANTS_SQL),
    (shard_jobs.merge_variants, shard_jobs.MERGE_VARIANTS_SQL),
    (shard_jobs.combine_variant_shards, shard_jobs.COMBINE_VARIANT_SHARDS_SQL),
    (shard_jobs.parse_count_lines, shard_jobs.PARSE_COUNT_LINES_SQL),
    (shard_jobs.merge_counts, shard_jobs.MERGE_COUNTS_SQL),
    (shard_jobs.combine_count_shards, shard_jobs.COMBINE_COUNT_SHARDS_SQL),
    (shard_jobs.merge_junctions, shard_jobs.MERGE_JUNCTIONS_SQL),
    (shard_jobs.annotate_variants, shard_jobs.ANNOTATE_VARIANTS_SQL),
    (shard_jobs.coding_effects, shard_jobs.CODING_EFFECTS_SQL),
    (read_jobs.ingest_fastq, read_jobs.INGEST_FASTQ_SQL),
    (read_jobs.write_intervals, read_jobs.WRITE_INTERVALS_SQL),
    (record_jobs.fix_qualities, record_jobs.FIX_QUALITIES_SQL),
    (record_jobs.quarantine_bad_qualities, record_jobs.QUARANTINE_BAD_QUALITIES_SQL),
    (record_jobs.set_read_group, record_jobs.SET_READ_GROUP_SQL),
    (record_jobs.pad_and_merge, record_jobs.PAD_AND_MERGE_SQL),
    (record_jobs.format_intervals, record_jobs.FORMAT_INTERVALS_SQL),
    (record_jobs.intersect_targets, record_jobs.INTERSECT_TARGETS_SQL),
    (record_jobs.filter_known_sites, record_jobs.FILTER_KNOWN_SITES_SQL),
    (record_jobs.decode_qualities, record_jobs.DECODE_QUALITIES_SQL),
    (region_jobs.read_stats, region_jobs.READ_STATS_SQL),
    (region_jobs.estimate_coverage, region_jobs.ESTIMATE_COVERAGE_SQL),
    (shard_jobs.splice_overhang, shard_jobs.SPLICE_OVERHANG_SQL),
    (region_jobs.route_reads, region_jobs.ROUTE_READS_SQL),
    (region_jobs.region_islands, region_jobs.REGION_ISLANDS_SQL),
    (region_jobs.targets_in_covered_regions, region_jobs.TARGETS_IN_COVERED_REGIONS_SQL),
    (region_jobs.known_sites_per_region, region_jobs.KNOWN_SITES_PER_REGION_SQL),
    (reference_jobs.regions_from_targets, reference_jobs.REGIONS_FROM_TARGETS_SQL),
    (reference_jobs.parse_read_groups, reference_jobs.PARSE_READ_GROUPS_SQL),
    (record_jobs.mark_duplicates, record_jobs.MARK_DUPLICATES_SQL),
    (record_jobs.duplicate_metrics, record_jobs.DUPLICATE_METRICS_SQL),
    (record_jobs.count_features, record_jobs.COUNT_FEATURES_SQL),
    (reference_jobs.chunk_genome, reference_jobs.CHUNK_GENOME_SQL),
    (reference_jobs.load_known_sites, reference_jobs.LOAD_KNOWN_SITES_SQL),
    (shard_jobs.combine_junction_shards, shard_jobs.COMBINE_JUNCTION_SHARDS_SQL),
    (region_jobs.sort_by_region, region_jobs.SORT_BY_REGION_SQL),
    (read_jobs.ingest_sam_text, read_jobs.INGEST_SAM_TEXT_SQL),
    (read_jobs.write_sam_text, read_jobs.WRITE_SAM_TEXT_SQL),
    (read_jobs.write_mate_fastq, read_jobs.WRITE_MATE_FASTQ_SQL),
    (region_jobs.region_plan_dryrun, region_jobs.REGION_PLAN_DRYRUN_SQL),
    (region_jobs.auto_region_plan, region_jobs.AUTO_REGION_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert rows(job(spark, sf001)) == sql_rows(duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The same statements over the small tables with nulls, repeated rows
    and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    assert rows(job(spark, odd)) == sql_rows(duck(odd), sql)


def test_minimum_slice_small_scale(spark, sf0001):
    got = rows(region_jobs.region_load(spark, sf0001))
    assert got == sql_rows(duck(sf0001), region_jobs.REGION_LOAD_SQL)
    assert len(got) > 0
