"""Worked examples for the operators, on small hand-built inputs."""

from pyspark.sql import functions as F

from strandline.functions.intervals import format_interval
from strandline.operators import  regions, variants
from strandline.sources.counts import parse_count_lines
from tests.builders import aln, contigs, plan

EXAMPLE_CONTIGS = [("chr1", 1000), ("chr2", 600), ("chrA", 50), ("chrB", 40), ("chrC", 10)]
EXAMPLE_PLAN = [
    (0, "chrA", 0, 51), (0, "chrB", 0, 41), (1, "chrC", 0, 11), (2, "chr1", 0, 334), (3, "chr1", 335, 669),
    (4, "chr1", 670, 1004), (5, "chr2", 0, 301), (6, "chr2", 302, 603),
]


def test_tile_genome_packs_and_tiles(spark):
    got = regions.tile_genome(contigs(spark, EXAMPLE_CONTIGS), 4).collect()
    assert sorted(tuple(r) for r in got) == sorted(EXAMPLE_PLAN)


def test_tile_genome_rejects_tiny_unit(spark):
    import pytest

    with pytest.raises(Exception, match="region size below 1"):
        regions.tile_genome(contigs(spark, [("c", 3)]), 10).collect()


def test_route_reads_end_points(spark):
    c = contigs(spark, EXAMPLE_CONTIGS)
    a = aln(spark, [{"name": "r234", "flag": 0, "contig": "chr1", "pos": 234, "cigar": "100M"},
                    {"name": "r235", "flag": 0, "contig": "chr1", "pos": 235, "cigar": "100M"}])
    got = regions.route_reads(a, plan(spark, EXAMPLE_PLAN), c).select("name", "region_id").collect()
    assert sorted(tuple(r) for r in got) == [("r234", 2), ("r235", 2), ("r235", 3)]


def test_route_pairs_mates_meet(spark):
    c = contigs(spark, EXAMPLE_CONTIGS)
    a = aln(spark, [{"name": "p", "flag": 65, "contig": "chr1", "pos": 300, "cigar": "100M", "mate_contig": "chr2", "mate_pos": 250}])
    from strandline.operators.filters import filter_pairs

    got = regions.route_pairs(filter_pairs(a, c), plan(spark, EXAMPLE_PLAN), c).select("region_id").collect()
    assert sorted(r[0] for r in got) == [2, 3, 5, 6]


def test_regions_from_targets(spark):
    c = contigs(spark, [("chr1", 1_000_000)])
    t = spark.createDataFrame(
        [(1, "chr1", 0, 300000, None), (2, "chr1", 0, 600000, None), (3, "chr1", 0, 900000, None)],
        "line_no long, contig string, start long, end long, name string",
    )
    got = regions.regions_from_targets(t, c).orderBy("region_id").collect()
    assert [tuple(r) for r in got] == [(0, "chr1", 0, 300001), (1, "chr1", 200001, 600001), (2, "chr1", 500001, 1000000)]
    a = aln(spark, [{"name": "x", "flag": 0, "contig": "chr1", "pos": 250000, "cigar": "100M"},
                    {"name": "y", "flag": 0, "contig": "chr1", "pos": 299950, "cigar": "100M"}])
    routed = regions.route_reads(a, regions.regions_from_targets(t, c), c).select("name", "region_id").collect()
    assert sorted(tuple(r) for r in routed) == [("x", 0), ("y", 0), ("y", 1)]


def test_alignment_ends(spark):
    from strandline.functions.cigar import alignment_end, five_prime

    a = aln(spark, [{"name": "f", "flag": 0, "contig": "c", "pos": 105, "cigar": "5S95M"},
                    {"name": "r", "flag": 16, "contig": "c", "pos": 100, "cigar": "90M10S"}])
    got = {r.name: (r.e, r.fp) for r in a.select("name", alignment_end("pos", "cigar").alias("e"), five_prime("pos", "cigar", "flag").alias("fp")).collect()}
    assert got == {"f": (199, 100), "r": (189, 199)}


def test_best_variant_ignores_alleles(spark):
    v = spark.createDataFrame(
        [(0, "chr1", 10, "A", ["C"], 30.0), (1, "chr1", 10, "A", ["G"], 50.0), (2, "chr1", 11, "A", ["G"], None)],
        "shard long, contig string, pos long, ref string, alt array<string>, qual double",
    )
    got = sorted((r.pos, r.alt[0]) for r in variants.best_variants(v).collect())
    assert got == [(10, "G"), (11, "G")]


def test_interval_text(spark):
    df = spark.createDataFrame([("chr1", 100, 349)], "contig string, start long, end long")
    r = df.select(format_interval("contig", "start", "end", "bed").alias("b"), format_interval("contig", "start", "end", "list").alias("l")).first()
    assert (r.b, r.l) == ("chr1\t99\t349", "chr1:100-349")
