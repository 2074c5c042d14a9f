"""Genome region plans and routing of records to regions.

A region plan is a small table ``region_id, contig, start, end``: its size is
bounded by the requested region count plus the number of contigs, so it is
broadcast (after a size check) as one array of regions per contig. Routing a
record is then a broadcast hash join on the contig plus an array lookup, with
no shuffle of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import small
from strandline.functions.flags import UNMAPPED, has_flag
from strandline.sources.dictionary import dictionary

PLAN_COLUMNS = ["region_id", "contig", "start", "end"]


def tile_genome(contigs: DataFrame, target: int = 25) -> DataFrame:
    """Split the genome into about ``target`` regions.

    With ``L = total length div target`` (required to be at least 1):
    contigs shorter than ``L`` are packed in dictionary order, each as
    ``[0, length + 1]`` under the current id, the id advancing after the
    packed length first exceeds ``L / 5``; every other contig is cut into
    ``n = ceil(length / L)`` tiles of ``size = length div n + 1`` bases,
    tile ``j`` being ``[j*(size+1), j*(size+1)+size]``. Ids start at 0.

    The plan is a fold with a reset over the dictionary, so it is evaluated
    as one ``aggregate`` over the dictionary's rows collected into a single
    array: the dictionary is a bounded reference table (one row per contig),
    and the plan it yields has at most ``target`` plus one row per contig.
    The plan stays lazy; no action runs while it is built.
    """
    target = int(target)
    d = dictionary(contigs)
    region = "struct<region_id:int,contig:string,start:long,end:long>"
    cs = d.agg(F.array_sort(F.collect_list(F.struct("contig_idx", "contig", "length"))).alias("cs"))
    total = F.aggregate("cs", F.lit(0).cast("long"), lambda a, c: a + c["length"])
    cs = cs.select("cs", F.floor(total / F.lit(target)).cast("long").alias("unit"))
    unit = F.col("unit")
    checked = F.when(unit >= 1, unit).otherwise(
        F.raise_error(F.concat(F.lit("region size below 1 for target "), F.lit(str(target))))
    )
    cs = cs.select("cs", checked.cast("long").alias("unit"))

    def pack(st, c):
        over = st["acc"] + c["length"] > unit / 5.0
        placed = F.struct(
            st["id"].alias("region_id"), c["contig"].alias("contig"),
            F.lit(0).cast("long").alias("start"), (c["length"] + 1).alias("end"),
        )
        return F.struct(
            F.when(over, st["id"] + 1).otherwise(st["id"]).alias("id"),
            F.when(over, F.lit(0).cast("long")).otherwise(st["acc"] + c["length"]).alias("acc"),
            F.concat(st["out"], F.array(placed)).alias("out"),
        )

    packed = F.aggregate(
        F.filter("cs", lambda c: c["length"] < unit),
        F.struct(F.lit(0).alias("id"), F.lit(0).cast("long").alias("acc"), F.array().cast(f"array<{region}>").alias("out")),
        pack,
    )

    def tile(st, c):
        n = F.ceil(c["length"] / unit).cast("long")
        size = F.floor(c["length"] / n).cast("long") + 1
        tiles = F.transform(
            F.sequence(F.lit(0).cast("long"), n - 1),
            lambda j: F.struct(
                (st["next"] + j).cast("int").alias("region_id"), c["contig"].alias("contig"),
                (j * (size + 1)).alias("start"), (j * (size + 1) + size).alias("end"),
            ),
        )
        return F.struct((st["next"] + n).cast("int").alias("next"), F.concat(st["out"], tiles).alias("out"))

    def with_tiles(p):
        used = p["id"] + F.when(p["acc"] > 0, 1).otherwise(0)
        return F.aggregate(
            F.filter("cs", lambda c: c["length"] >= unit),
            F.struct(used.cast("int").alias("next"), p["out"].alias("out")),
            tile,
        )

    return cs.select(F.explode(with_tiles(packed)["out"]).alias("r")).select("r.*").select(*PLAN_COLUMNS)


def regions_from_targets(targets: DataFrame, contigs: DataFrame, overlap: int = 100_000) -> DataFrame:
    """One region per target line on a known contig, stretched so each
    contig is covered from 0 to its length.

    Lines are ordered by (contig_idx, BED end, line_no); with ``e`` the BED
    end plus 1, a contig's first line starts at 0 and later lines at the
    previous line's ``e - overlap``; lines end at ``e``, the contig's last at
    the contig length. The BED start is ignored.
    """
    d = dictionary(contigs)
    t = targets.join(d, "contig", "inner").select("line_no", "contig", "contig_idx", "length", (F.col("end") + 1).alias("e"))
    by_contig = Window.partitionBy("contig_idx").orderBy("e", "line_no")
    # One row per contig: how many lines those before it have.
    before = F.sum("lines").over(Window.orderBy("contig_idx").rowsBetween(Window.unboundedPreceding, -1))
    counts = t.groupBy("contig_idx").agg(F.count(F.lit(1)).alias("lines")).select("contig_idx", F.coalesce(before, F.lit(0)).alias("before"))
    prev_e = F.lag("e").over(by_contig)
    is_last = F.lead("e").over(by_contig).isNull()
    return t.join(small(counts), "contig_idx").select(
        (F.col("before") + F.row_number().over(by_contig) - 1).cast("int").alias("region_id"),
        "contig",
        F.when(prev_e.isNull(), F.lit(0).cast("long")).otherwise(prev_e - overlap).alias("start"),
        F.when(is_last, F.col("length")).otherwise(F.col("e")).alias("end"),
    )


def plan_lookup(plan: DataFrame) -> DataFrame:
    """``contig, regions``: each contig's regions as an array sorted by
    (start, region_id), ready for a broadcast join. ``reach`` is the furthest end up
    to and with a region, so it never falls."""
    in_order = Window.partitionBy("contig").orderBy("start", "region_id").rowsBetween(Window.unboundedPreceding, 0)
    reach = plan.where(F.col("end").isNotNull()).withColumn("reach", F.max("end").over(in_order))
    return small(reach.groupBy("contig").agg(F.array_sort(F.collect_list(F.struct("start", "region_id", "reach"))).alias("regions")))


# Regions that a contig can have.
_STEPS = [1 << k for k in range(20, -1, -1)]


def _by_halves(r: F.Column, p: F.Column) -> F.Column:
    """How many regions of ``r`` end before ``p``, in any plan."""
    steps = F.filter(F.array(*map(F.lit, _STEPS)), lambda step: step <= F.size(r))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(r, n + step - 1)["reach"] < p, n + step).otherwise(n))


def probe_region(regions, probe) -> F.Column:
    """Region id of the first region (in plan order) whose end is at least
    ``probe``, provided its start is at most ``probe``; else null. A deeply sequenced
    genome has thousands of regions. Tiles of one size are found by the share of the
    contig before ``probe``; where that is another region, they are searched by halves."""
    p = F.col(probe) if isinstance(probe, str) else probe
    r = F.col(regions) if isinstance(regions, str) else regions
    n = F.size(r)
    last = F.get(r, n - 1)["reach"]
    guess = F.greatest(F.lit(0), F.least(n - 1, F.floor(p.cast("double") * n / (last + 1)).cast("int")))
    found = (F.get(r, guess)["reach"] >= p) & ((guess == 0) | (F.get(r, F.greatest(guess - 1, F.lit(0)))["reach"] < p))
    hit = F.get(r, F.when(found, guess).otherwise(_by_halves(r, p)))
    return F.when(p.isNotNull() & (p <= last) & (hit["start"] <= p), hit["region_id"])


def _probes(aln: DataFrame, lookup: DataFrame, with_mate: bool) -> DataFrame:
    own = lookup.select(F.col("contig").alias("_rt_c"), F.col("regions").alias("_rt_own"))
    out = aln.join(own, aln["contig"] == own["_rt_c"], "left").drop("_rt_c")
    length = F.coalesce(F.length("seq"), F.lit(0))
    ids = [probe_region("_rt_own", p) for p in (F.col("pos"), F.col("pos") + length)]
    if with_mate:
        mate = lookup.select(F.col("contig").alias("_rt_mc"), F.col("regions").alias("_rt_mate"))
        out = out.join(mate, out["mate_contig"] == mate["_rt_mc"], "left").drop("_rt_mc")
        ids += [probe_region("_rt_mate", p) for p in (F.col("mate_pos"), F.col("mate_pos") + length)]
    none = F.array(F.lit(None).cast("int"))
    return out.withColumn("_rt_ids", F.array_except(F.array(*ids), none)).drop("_rt_own", "_rt_mate")


def region_ids(aln: DataFrame, plan: DataFrame, with_mate: bool = True, known: DataFrame | None = None) -> DataFrame:
    """Add ``region_ids``: the distinct regions a record reaches (empty when
    none). ``known`` restricts probes to contigs of the dictionary."""
    lookup = plan_lookup(plan)
    if known is not None:
        names = dictionary(known).select("contig")
        lookup = small(lookup.join(names, "contig", "left_semi"))
    return _probes(aln, lookup, with_mate).withColumnRenamed("_rt_ids", "region_ids")


def route_pairs(kept: DataFrame, plan: DataFrame, contigs: DataFrame | None = None) -> DataFrame:
    """One row per (record, distinct region) over the probes ``pos``,
    ``pos + length(seq)``, ``mate_pos`` and ``mate_pos + length(seq)``, so
    the two mates of a pair meet in a region. Records reaching no region are
    dropped (count them with :func:`strandline.operators.stats.read_stats`).
    """
    cols = kept.columns
    r = region_ids(kept, plan, True, contigs)
    return r.select(F.explode("region_ids").alias("region_id"), *cols)


def route_reads(aln: DataFrame, plan: DataFrame, contigs: DataFrame) -> DataFrame:
    """Single-end routing: mapped records on known contigs, probes ``pos``
    and ``pos + length(seq)`` on the record's own contig."""
    cols = aln.columns
    names = dictionary(contigs).select("contig")
    mapped = aln.filter(~has_flag("flag", UNMAPPED)).join(names, "contig", "left_semi")
    r = region_ids(mapped, plan, False)
    return r.select(F.explode("region_ids").alias("region_id"), *cols)


def region_load(routed: DataFrame) -> DataFrame:
    """``region_id, records, total``: routed rows per region and over all.
    Partial aggregation sends one row per region and task to the shuffle."""
    per = routed.groupBy("region_id").agg(F.count(F.lit(1)).alias("records"))
    return per.withColumn("total", F.sum("records").over(Window.partitionBy()))
