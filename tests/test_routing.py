"""Routing of records over plans with many, overlapping and nested regions."""

import random

from strandline.operators import regions


def test_each_probe_takes_the_first_region_that_reaches_it(spark):
    rng = random.Random(5)
    plan = [(i, "c1", s := rng.randrange(100_000), s + rng.randrange(300)) for i in range(3000)] + [(3000, "c2", 50, 90)]
    records = [(i, "c1", rng.randrange(101_000), rng.choice(["c1", "c2", None]), rng.randrange(200), "ACGT" * 5) for i in range(300)]
    records += [(300, "c2", 60, None, None, None), (301, "c3", 60, "c2", 40, "ACGT" * 5), (302, "c1", None, None, None, "A")]

    def region(contig, at):
        if at is None:
            return None
        first = next((r for r in sorted(plan, key=lambda r: (r[2], r[0])) if r[1] == contig and r[3] >= at), None)
        return first[0] if first and first[2] <= at else None

    want = set()
    for i, contig, pos, mate, mate_pos, seq in records:
        for c, p in ((contig, pos), (mate, mate_pos)):
            want |= {(i, r) for at in (p, p and p + len(seq or "")) if (r := region(c, at)) is not None}
    df = spark.createDataFrame(records, "id int, contig string, pos long, mate_contig string, mate_pos long, seq string")
    routed = regions.route_pairs(df, spark.createDataFrame(plan, "region_id int, contig string, start long, end long"))
    assert sorted((r.id, r.region_id) for r in routed.collect()) == sorted(want)


def test_equal_tiles_are_found_at_their_borders(spark):
    contigs = spark.createDataFrame([(0, "c1", 10_007), (1, "c2", 4_001), (2, "c3", 90)], "contig_idx int, contig string, length long")
    plan = regions.tile_genome(contigs, 40).collect()
    probes = [(r.contig, at) for r in plan for at in (r.start - 1, r.start, r.end, r.end + 1)]
    df = spark.createDataFrame([(i, c, at, None, None, None) for i, (c, at) in enumerate(probes)], "id int, contig string, pos long, mate_contig string, mate_pos long, seq string")
    want = {(i, r.region_id) for i, (c, at) in enumerate(probes) for r in plan if r.contig == c and r.start <= at <= r.end}
    assert sorted((r.id, r.region_id) for r in regions.route_pairs(df, regions.tile_genome(contigs, 40)).collect()) == sorted(want)
