"""Protein effects on a small genome made up for the test, worked out by hand."""

from strandline.operators.coding import coding_effects
from strandline.plans.shard_jobs import first_header

GENOME = "CCATGAACCGGTTTTGGTAACNACC"  # from position 1; pieces of 10 bases


def effects(spark, lines, calls):
    genome = spark.createDataFrame([("c", i + 1, GENOME[i : i + 10]) for i in range(0, len(GENOME), 10)], "contig string, start long, seq string")
    lines = spark.createDataFrame([(i, "c", *x, "g", "t") for i, x in enumerate(lines)], "line_no long, contig string, start long, end long, strand string, frame int, gene_id string, transcript_id string")
    calls = spark.createDataFrame([("c", *x) for x in calls], "contig string, pos long, ref string, alt array<string>")
    return {(r.pos, r.alt): (r.ref_aa, r.alt_aa, r.effect) for r in coding_effects(calls, lines, genome).collect()}


def test_codons_span_introns_and_overlapping_lines(spark):
    # ATG AA|T TTG GTA AC without the intron CCGGT; two lines share three bases.
    lines = [(3, 7, "+", 0), (13, 17, "+", 1), (15, 21, "+", 2)]
    calls = [(5, "G", ["A"]), (7, "A", ["g", "G", "N"]), (9, "C", ["A"]), (13, "T", ["A", "TA"]), (15, "T", ["A"]), (17, "G", ["T"]), (19, "A", ["G"]), (20, "A", ["C"])]
    assert effects(spark, lines, [*calls, (6, "AACC", ["A"]), (8, "CCGGTT", ["C"]), (2, "CATGAACCGGTTT", None)]) == {
        (5, "A"): ("M", "I", "missense"),
        (7, "G"): ("N", "S", "missense"),
        (7, "N"): (None, None, "unknown"),
        (13, "A"): ("N", "K", "missense"),
        (13, "TA"): (None, None, "frameshift"),
        (15, "A"): ("L", "*", "stop_gained"),
        (17, "T"): ("V", "L", "missense"),
        (19, "G"): ("V", "V", "synonymous"),
        (20, "C"): (None, None, "unknown"),
        (6, "A"): (None, None, "inframe"),
        (8, "C"): (None, None, "frameshift"),
    }


def test_reverse_strand_starts_after_the_frame_of_its_last_line(spark):
    # Read backwards: TT ACC AAA ACC GGT TCA.
    calls = [(20, "A", ["C"]), (18, "T", ["C"]), (15, "T", ["A"]), (7, "A", ["C"]), (5, "G", ["T"])]
    assert effects(spark, [(4, 9, "-", 0), (10, 20, "-", 2)], calls) == {
        (20, "C"): (None, None, "unknown"),
        (18, "C"): ("T", "A", "missense"),
        (15, "A"): ("K", "*", "stop_gained"),
        (7, "C"): ("G", "G", "synonymous"),
        (5, "T"): ("S", "*", "stop_gained"),
    }


def test_lost_stops_and_unknown_bases(spark):
    assert effects(spark, [(18, 23, "+", None)], [(18, "T", ["G"]), (21, "C", ["A"])]) == {(18, "G"): ("*", "E", "stop_lost"), (21, "A"): (None, None, "unknown")}


def test_combined_calls_keep_the_first_header(spark):
    lines = [(3, 1, "##other"), (1, 2, "#CHROM"), (1, 1, "##café")]
    headers = spark.createDataFrame(lines, "shard long, line_no long, line string")
    assert sorted(tuple(r) for r in first_header(headers).collect()) == [(1, "##café"), (2, "#CHROM")]
