"""Single-base variants and recalibrated base qualities, from prepared records."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import small
from strandline.functions.flags import DUPLICATE, SECONDARY, SUPPLEMENTARY
from strandline.operators.pileup import DEEP, count_mismatches, sum_evidence

# Chances of the genotypes before any read is seen: none, one or both alleles differ.
PRIORS = {"0/0": 0.9985, "0/1": 0.001, "1/1": 0.0005}
LEAST_QUAL = 30


def _counted(records: DataFrame, least_mapq: int) -> DataFrame:
    ignored = F.col("flag").bitwiseAND(F.lit(SECONDARY | SUPPLEMENTARY | DUPLICATE)) != 0
    return records.where(~ignored & (F.col("mapq") >= least_mapq) & F.col("seq").isNotNull() & F.col("qual").isNotNull() & F.col("cigar").isNotNull())


def call_variants(records: DataFrame, read_groups: DataFrame, genome: DataFrame, least_qual: float = LEAST_QUAL, deep: int = DEEP) -> DataFrame:
    """Positions at which a sample differs from the genome.

    ``records`` are prepared: qualities as Phred+33, duplicates marked. Secondary,
    supplementary and duplicate records, mapping qualities under 20 and bases under
    10 don't count. A record's sample is its read group's; records without one are a
    sample of their own. The other allele is the base with the highest sum of
    qualities, the first of equal ones.

    Returns ``sample, contig, pos, ref, alt, genotype`` (0/1 or 1/1), ``depth,
    alt_depth, qual``: ten times the negative decimal logarithm of the chance that
    the sample has no other allele, at least ``least_qual``."""
    samples = small(read_groups.select(F.col("id").alias("read_group"), "sample"))
    found = sum_evidence(_counted(records, 20).join(samples, "read_group", "left"), genome, "sample", deep=deep)
    differ = F.filter("evidence", lambda e: (e.base != F.col("ref")) & (e.n > 0))
    # Of equal sums, the first base in the alphabet.
    best = F.array_max(F.transform(differ, lambda e: F.struct(e.quality, -F.ascii(e.base), e.alias("e"))))
    found = found.withColumn("alt", best["e"]).where("alt is not null").withColumn("own", F.filter("evidence", lambda e: e.base == F.col("ref"))[0])
    total = lambda name: F.aggregate("evidence", F.lit(0.0), lambda x, e: x + e[name])
    own, alt, rest = F.col("own"), F.col("alt"), total("other") - F.col("own.other") - F.col("alt.other")
    chance = {"0/0": own["own"] + alt["other"] + rest, "0/1": own["half"] + alt["half"] + rest, "1/1": own["other"] + alt["own"] + rest}
    found = found.select(
        "sample", "contig", "pos", "ref", alt["base"].alias("alt"), total("n").cast("long").alias("depth"), alt["n"].cast("long").alias("alt_depth"),
        *((value + math.log(PRIORS[name])).alias(name) for name, value in chance.items()),
    )
    names = [F.col(f"`{name}`") for name in PRIORS]
    most = F.greatest(*names)
    every = most + F.log(sum((F.exp(x - most) for x in names), F.lit(0.0)))
    found = found.withColumn("qual", (every - F.col("`0/0`")) * (10 / math.log(10)))
    genotype = F.when(F.col("`1/1`") > F.col("`0/1`"), "1/1").otherwise("0/1")
    return found.where(F.col("qual") >= least_qual).select("sample", "contig", "pos", "ref", "alt", genotype.alias("genotype"), "depth", "alt_depth", "qual")


def recalibration_table(records: DataFrame, genome: DataFrame, known_sites: DataFrame, deep: int = DEEP) -> DataFrame:
    """``read_group, reported, bases, mismatches, quality``: how often bases of a
    reported quality really differ from the genome, and the quality that this makes.

    Known variant sites, N, secondary, supplementary and duplicate records, and
    those with mapping quality 0 count nowhere; equal records count once."""
    counts = count_mismatches(_counted(records, 1), genome, known_sites, deep=deep)
    quality = F.round(-10 * F.log10((F.col("mismatches") + 1) / (F.col("bases") + 2))).cast("int")
    return counts.withColumn("quality", quality)


def recalibrate_qualities(records: DataFrame, table: DataFrame) -> DataFrame:
    """Every record with its qualities replaced by those of the table; qualities
    that it lacks stay as they are."""
    marks = table.groupBy(F.col("read_group").alias("_group")).agg(F.sort_array(F.collect_list(F.struct("reported", "quality"))).alias("_q"))
    text = lambda name: F.array_join(F.transform("_q", lambda q: F.char(q[name] + 33)), "")
    marks = small(marks.select("_group", text("reported").alias("_from"), text("quality").alias("_to")))
    changed = records.join(marks, F.col("read_group").eqNullSafe(F.col("_group")), "left")
    qual = F.when(F.col("_from").isNull(), F.col("qual")).otherwise(F.expr("translate(qual, _from, _to)"))
    return changed.withColumn("qual", qual).select(records.columns)
