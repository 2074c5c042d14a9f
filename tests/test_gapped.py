"""Gapped placements against the whole matrix of a plain dynamic program. Genome and
reads are random sequences made up for the test."""

import random
import re

import numpy as np

from strandline.operators import gapped

COMP = str.maketrans("ACGTN", "TGCAN")


def whole_matrix(read, ref):
    """Least loss of the read anywhere in ``ref``, by plain recursion over all cells. No
    base may lie further to the right of its own place than ``ref`` is longer."""
    shifts = range(len(ref) - len(read) + 1)
    inf = float("inf")
    m = [0] * (len(ref) + 1)
    ins = dele = [inf] * (len(ref) + 1)
    for i, base in enumerate(read):
        m2, i2, d2 = ([inf] * (len(ref) + 1) for _ in range(3))
        for j in (i + 1 + x for x in shifts):
            if j:
                m2[j] = min(m[j - 1], ins[j - 1], dele[j - 1]) + (5 if base != ref[j - 1] or base == "N" else 0)
                d2[j] = min(min(m2[j - 1], i2[j - 1]) + 7, d2[j - 1] + 1)
            if i:
                i2[j] = min(min(m[j], dele[j]) + 8, ins[j] + 2)
        m, ins, dele = m2, i2, d2
    return min(m)


def cost_of(read, ref, at, cigar):
    cost = i = 0
    for n, op in re.findall(r"(\d+)([MID])", cigar):
        n = int(n)
        if op == "M":
            cost += 5 * sum(a != b or a == "N" for a, b in zip(read[i : i + n], ref[at : at + n], strict=True))
        else:
            cost += 6 + n * (2 if op == "I" else 1)
        i += n * (op != "D")
        at += n * (op != "I")
    assert i == len(read)
    return cost


def test_windows_equal_the_whole_matrix():
    rng = random.Random(5)
    for _ in range(300):
        ref = "".join(rng.choice("ACGTN" if rng.random() < 0.1 else "AC") for _ in range(47))
        read = list(ref[9:39])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(3, len(read) - 3)
            read[at : at + rng.randrange(3)] = rng.choices("ACGT", k=rng.randrange(4))
        read = "".join(read)[:30]
        window = ref[: len(read) + 17]
        cost, at, cigar = gapped.place_in_windows(*(np.frombuffer(x.encode(), np.uint8)[None] for x in (read, window)), 10**6)[0]
        assert cost == cost_of(read, window, at, cigar) == whole_matrix(read, window)


def test_unlike_windows_are_told_by_their_words():
    rng = np.random.default_rng(3)
    bases = np.frombuffer(b"ACGT", np.uint8)
    windows = bases[rng.integers(0, 4, (200, 147))]
    reads = windows[:, 16:116].copy()
    reads[50:100, rng.integers(0, 100, 4)] = ord("N")
    for i, at in enumerate(rng.integers(10, 90, 50)):
        reads[i, at:] = windows[i, 16 + at + 3 : 119]
    reads[150:] = bases[rng.integers(0, 4, (50, 100))]
    bound = gapped.least_losses(reads, windows)
    assert all(low <= found[0] for low, found in zip(bound, gapped.place_in_windows(reads, windows, 10**6), strict=True))
    assert (bound[:150] <= gapped.DEFAULT_LOSS).all() and (bound[150:] > gapped.DEFAULT_LOSS).all()


def test_reads_with_gaps_find_their_place(spark):
    rng = random.Random(11)
    genome = {name: "".join(rng.choice("ACGT") for _ in range(n)) for name, n in (("a", 5000), ("b", 2500))}
    genome["b"] = genome["b"][:1000] + genome["a"][3000:3200] + genome["b"][1200:]
    a = genome["a"]
    planted = [
        (a[100:150] + a[155:205], ("a", 101, False, 11, 60)),
        ((a[400:440] + "GATTACA" + a[440:493]).translate(COMP)[::-1], ("a", 401, True, 20, 60)),
        (a[:30] + a[40:110], ("a", 1, False, 16, 60)),
        (a[4890:4950] + a[4962:], ("a", 4891, False, 18, 60)),
        (a[3050:3100] + a[3103:3153], ("a", 3051, False, 9, 0)),
        (a[2040:2070] + "N" + a[2071:2100] + a[2104:2144], ("a", 2041, False, 15, 60)),
        (a[600:640] + a[700:760], None),
        ("".join(rng.choice("ACGT") for _ in range(100)), None),
        ("ACG", None),
    ]
    reads = spark.createDataFrame([("f", i, f"r{i}", 0, s, "I" * len(s)) for i, (s, _) in enumerate(planted)], "file string, ordinal long, name string, mate int, seq string, qual string")
    pieces = spark.createDataFrame([(n, i + 1, s[i : i + 900]) for n, s in genome.items() for i in range(0, len(s), 900)], "contig string, start long, seq string")
    contigs = spark.createDataFrame([(i, n, len(s)) for i, (n, s) in enumerate(genome.items())], "contig_idx int, contig string, length long")
    got = {r.ordinal: r for r in gapped.align_gapped(reads, pieces, contigs).collect()}
    for i, (s, want) in enumerate(planted):
        if want is None:
            assert i not in got
            continue
        r = got[i]
        assert (r.contig, r.pos, r.reverse, len(s) - r.score, r.mapq) == want
        shown = s.translate(COMP)[::-1] if r.reverse else s
        assert cost_of(shown, genome[r.contig], r.pos - 1, r.cigar) == want[3]
