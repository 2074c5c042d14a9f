"""Variant calls and recalibrated qualities against a count of every base, on a
genome and reads made up here."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.operators import calling

RECORD = "name string, flag int, contig string, pos long, mapq int, cigar string, seq string, qual string, read_group string"


@pytest.fixture(scope="module")
def case(spark):
    rng = np.random.default_rng(8)
    genome = {"c1": "".join(rng.choice(list("ACGTacgtN"), 20300, p=[0.22] * 4 + [0.025] * 4 + [0.02])), "c2": "".join(rng.choice(list("ACGT"), 400))}
    changed = {c: list(s.upper()) for c, s in genome.items()}
    for c, n in (("c1", 60), ("c2", 12)):
        for at in rng.integers(0, len(genome[c]), n):
            changed[c][at] = str(rng.choice(list("ACGT")))
    rows = []
    for i in range(2500):
        contig = "c2" if i % 3 == 0 else "c1"
        start = int(rng.integers(0, 300) if contig == "c2" else rng.choice([9900, 50, 19950]) + rng.integers(0, 60))
        cigar, source = [("80M", [(0, 80)]), ("5S30M3D40M2H", [(-5, 0), (0, 30), (33, 73)]), ("20=2I1X50N37M", [(0, 20), (-2, 0), (20, 21), (71, 108)])][i % 3 if contig == "c1" else 0]
        seq = "".join("".join(rng.choice(list("ACGT"), -a)) if a < 0 else "".join((changed if i % 2 else {c: s.upper() for c, s in genome.items()})[contig][start + a : start + b]) for a, b in source)
        seq = "".join(str(rng.choice(list("ACGTN"))) if rng.random() < 0.02 else x for x in seq)
        qual = "".join(chr(33 + int(q)) for q in rng.choice([2, 9, 10, 20, 37], len(seq)))
        if i % 50 == 7:
            qual = qual[:-1]
        rows.append((f"r{i}", [0, 16, 256, 1024, 2048][0 if i % 11 else i % 5], contig, start + 1, [60, 20, 19, 0][0 if i % 13 else i % 4], cigar, seq.lower() if i % 17 == 0 else seq, qual, ["a", "b", None, "x"][i % 4]))
    rows += rows[:300]
    rows.append(("n", 0, "c1", 5, 60, "3M", None, None, "a"))
    pieces = [(c, i + 1, s[i : i + 7000]) for c, s in genome.items() for i in range(0, len(s), 7000)]
    return (
        genome,
        rows,
        spark.createDataFrame(pieces, "contig string, start long, seq string"),
        spark.createDataFrame(rows, RECORD).repartition(5),
        spark.createDataFrame([("a", "s1"), ("b", "s1"), ("x", "s2")], "id string, sample string"),
    )


def bases(genome, rows, least_mapq):
    """Every aligned base: read group, contig, place, read base, genome base, quality."""
    for _, flag, contig, pos, mapq, cigar, seq, qual, group in set(rows):
        if flag & (256 | 1024 | 2048) or mapq < least_mapq or seq is None or len(seq) != len(qual):
            continue
        read, at = 0, pos
        for n, op in re.findall(r"(\d+)(.)", cigar):
            for _ in range(int(n)):
                if op in "M=X":
                    b, g = seq[read].upper(), genome[contig][at - 1].upper()
                    if "N" not in (b, g):
                        yield group, contig, at, b, g, ord(qual[read]) - 33
                read += op in "MIS=X"
                at += op in "MDN=X"


@pytest.mark.parametrize("deep", [500_000, 150])
def test_calls_equal_a_count_of_every_base(case, deep):
    genome, rows, pieces, records, groups = case
    columns = {}
    for group, contig, at, b, g, q in bases(genome, rows, 20):
        if q >= 10:
            columns.setdefault(({"a": "s1", "b": "s1", "x": "s2"}.get(group), contig, at, g), []).append((b, 10 ** (-q / 10), q))
    expected = {}
    for (sample, contig, at, ref), column in columns.items():
        sums = {}
        for b, _, q in column:
            if b != ref:
                sums[b] = sums.get(b, 0) + q
        if not sums:
            continue
        alt = min(sums, key=lambda b: (-sums[b], b))
        p = {}
        for name, alleles in (("0/0", ref + ref), ("0/1", ref + alt), ("1/1", alt + alt)):
            p[name] = math.log(calling.PRIORS[name]) + sum(math.log(sum(1 - e if b == a else e / 3 for a in alleles) / 2) for b, e, _ in column)
        top = max(p.values())
        qual = -10 * (p["0/0"] - top - math.log(sum(math.exp(x - top) for x in p.values()))) / math.log(10)
        if qual >= 30:
            expected[sample, contig, at] = (ref, alt, "1/1" if p["1/1"] > p["0/1"] else "0/1", len(column), sum(b == alt for b, _, _ in column), pytest.approx(qual))
    found = {tuple(r[:3]): tuple(r[3:]) for r in calling.call_variants(records, groups, pieces, deep=deep).collect()}
    assert len(expected) > 20 and found == expected


def test_recalibrated_qualities_equal_a_count_of_every_base(spark, case):
    genome, rows, pieces, records, _ = case
    sites = [("c1", 9990, "ACGTACGTACGTACG"), ("c2", 100, "A"), ("unknown", 3, "A")]
    known = {(c, p + i) for c, p, ref in sites for i in range(len(ref))}
    counts = {}
    for group, contig, at, b, g, q in bases(genome, rows, 1):
        if (contig, at) not in known:
            n = counts.setdefault((group, q), [0, 0])
            n[0] += 1
            n[1] += b != g
    table = calling.recalibration_table(records, pieces, spark.createDataFrame(sites, "contig string, pos long, ref string"))
    new = {k: round(-10 * math.log10((wrong + 1) / (n + 2))) for k, (n, wrong) in counts.items()}
    assert {(r.read_group, r.reported): (r.bases, r.mismatches, r.quality) for r in table.collect()} == {k: (*counts[k], new[k]) for k in counts}
    extra = records.limit(1).withColumns({"read_group": F.lit("unseen"), "qual": F.lit("#I")})
    changed = calling.recalibrate_qualities(records.union(extra), table)
    expected = [(*r[:7], r[7] and "".join(chr(33 + new.get((r[8], ord(c) - 33), ord(c) - 33)) for c in r[7]), r[8]) for r in rows]
    assert sorted((tuple(r) for r in changed.where("read_group is null or read_group != 'unseen'").collect()), key=repr) == sorted(expected, key=repr)
    assert [r.qual for r in changed.where("read_group = 'unseen'").collect()] == ["#I"]
