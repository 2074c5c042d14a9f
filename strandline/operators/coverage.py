"""Sequencing depth over capture targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.cigar import aligned_blocks
from strandline.functions.flags import DUPLICATE, SECONDARY, SUPPLEMENTARY, UNMAPPED
from strandline.operators.range_join import overlap_join
from strandline.sources.dictionary import dictionary

MIN_DEPTH = 20


def target_coverage(aln: DataFrame, targets: DataFrame, contigs: DataFrame, min_depth: int = MIN_DEPTH) -> DataFrame:
    """Depth of each target line: ``length, mean_depth, covered_bases`` (depth
    of at least 1) and ``deep_bases`` (at least ``min_depth``).

    The depth at a base is the number of fragments (records of one name) that
    align a base there; overlapping mates and repeated records count once.
    Unmapped, secondary, supplementary and duplicate records are ignored.

    Depth is kept as its changes along a target, which are summed map-side, so
    cost grows with the records and not with the bases they cover. Lines with
    the same interval share one computation.
    """
    if min_depth < 1:
        raise ValueError("min_depth must be 1 or more")
    ignore = UNMAPPED | SECONDARY | SUPPLEMENTARY | DUPLICATE
    usable = (F.col("flag").bitwiseAND(F.lit(ignore)) == 0) & F.col("contig").isNotNull() & F.col("pos").isNotNull() & F.col("cigar").isNotNull()
    # A deletion covers nothing, so it parts blocks as an intron does.
    blocks = aln.filter(usable).select("name", "contig", F.explode(aligned_blocks("pos", F.translate("cigar", "D", "N"))).alias("b"))
    blocks = blocks.select("name", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end")).filter("b_start <= b_end").distinct()

    spans = targets.select("contig", F.col("start").alias("t_start"), F.col("end").alias("t_end")).distinct()
    spans = spans.join(dictionary(contigs).select("contig", "length"), "contig")
    spans = spans.withColumn("t_last", F.least("t_end", "length")).drop("length").filter("t_start <= t_last")
    place = ["contig", "t_start", "t_end"]
    hits = overlap_join(blocks, spans, ["contig"], ("b_start", "b_end"), ("t_start", "t_last"))
    hits = hits.select(*place, "name", F.greatest("b_start", "t_start").alias("low"), F.least("b_end", "t_last").alias("high"))

    # Take from each block what earlier blocks of its fragment cover.
    earlier = Window.partitionBy(*place, "name").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    fresh = hits.withColumn("after", F.max("high").over(earlier) + 1)
    fresh = fresh.withColumn("low", F.greatest("low", "after")).filter("low <= high")
    change = F.explode(F.array(F.struct(F.col("low").alias("at"), F.lit(1).alias("by")), F.struct((F.col("high") + 1).alias("at"), F.lit(-1).alias("by"))))
    changes = fresh.select(*place, change.alias("c")).groupBy(*place, "c.at").agg(F.sum("c.by").alias("by"))
    along = Window.partitionBy(*place).orderBy("at")
    steps = changes.select(*place, F.sum("by").over(along).alias("depth"), (F.lead("at").over(along) - F.col("at")).alias("bases"))
    depth = steps.groupBy(*place).agg(
        F.sum(F.col("depth") * F.col("bases")).alias("total"),
        F.sum(F.when(F.col("depth") >= 1, F.col("bases"))).alias("covered"),
        F.sum(F.when(F.col("depth") >= min_depth, F.col("bases"))).alias("deep"),
    )

    lines = targets.withColumnsRenamed({"start": "t_start", "end": "t_end"}).join(depth, place, "left")
    length = F.col("t_end") - F.col("t_start") + 1
    none = F.lit(0).cast("long")
    return lines.select(
        "line_no",
        "contig",
        F.col("t_start").alias("start"),
        F.col("t_end").alias("end"),
        "name",
        length.alias("length"),
        (F.coalesce("total", none) / length).alias("mean_depth"),
        F.coalesce("covered", none).alias("covered_bases"),
        F.coalesce("deep", none).alias("deep_bases"),
    )
