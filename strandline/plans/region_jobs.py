"""Jobs that plan genome regions and route records to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import fresh_output, load
from strandline.operators import filters, islands, regions, stats
from strandline.operators.range_join import BIN_WIDTH, overlap_join
from strandline.operators.ranking import rank_within
from strandline.sinks.text import write_beside
from strandline.sources.dictionary import attach_index
from strandline.sources.fastq import ingest_fastq
from strandline.sources.targets import load_targets

DEFAULT_TARGET = 25

# The automatic region plan for 25 regions, written with a recursive fold for
# the packed short contigs. Shared by the routing oracles below.
TILE_GENOME_SQL = """
WITH RECURSIVE tot AS (SELECT sum(length) // 25 AS l FROM contigs),
short AS (
  SELECT row_number() OVER (ORDER BY contig_idx) AS rn, contig, length
  FROM contigs, tot WHERE length < tot.l
),
fold(rn, contig, length, rid, next_id, acc) AS (
  SELECT s.rn, s.contig, s.length, 0,
         CASE WHEN s.length > t.l / 5.0 THEN 1 ELSE 0 END,
         CASE WHEN s.length > t.l / 5.0 THEN 0 ELSE s.length END
  FROM short s, tot t WHERE s.rn = 1
  UNION ALL
  SELECT s.rn, s.contig, s.length, f.next_id,
         CASE WHEN f.acc + s.length > t.l / 5.0 THEN f.next_id + 1 ELSE f.next_id END,
         CASE WHEN f.acc + s.length > t.l / 5.0 THEN 0 ELSE f.acc + s.length END
  FROM fold f JOIN short s ON s.rn = f.rn + 1, tot t
),
used AS (
  SELECT coalesce(max(next_id + CASE WHEN acc > 0 THEN 1 ELSE 0 END), 0) AS u
  FROM fold WHERE rn = (SELECT max(rn) FROM short)
),
big AS (
  SELECT contig, contig_idx, length, ceil(length / tot.l)::BIGINT AS n FROM contigs, tot WHERE length >= tot.l
),
firsts AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY contig_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f
  FROM big
),
tiles AS (SELECT contig, length, n, f, unnest(range(n)) AS j FROM firsts)
SELECT rid::INTEGER AS region_id, contig, 0::BIGINT AS start, (length + 1)::BIGINT AS "end" FROM fold
UNION ALL
SELECT (used.u + f + j)::INTEGER, contig, j * (length // n + 2), j * (length // n + 2) + length // n + 1
FROM tiles, used
"""

# Records kept by the pair filter, probed against the 25-region plan; one
# row per (record, distinct region).
_ROUTE_PAIRS_SQL = f"""
WITH plan AS ({TILE_GENOME_SQL}),
recs AS (
  SELECT row_number() OVER () AS rid, a.* FROM alignments a
  LEFT JOIN contigs c ON a.contig = c.contig
  LEFT JOIN contigs m ON a.mate_contig = m.contig
  WHERE a.flag & 4 = 0 AND (c.contig_idx IS NOT NULL OR m.contig_idx IS NOT NULL)
),
probes AS (
  SELECT rid, contig AS pc, pos AS p FROM recs WHERE pos IS NOT NULL
  UNION ALL SELECT rid, contig, pos + coalesce(length(seq), 0) FROM recs WHERE pos IS NOT NULL
  UNION ALL SELECT rid, mate_contig, mate_pos FROM recs WHERE mate_pos IS NOT NULL
  UNION ALL SELECT rid, mate_contig, mate_pos + coalesce(length(seq), 0) FROM recs WHERE mate_pos IS NOT NULL
),
firsts AS (
  SELECT pr.rid, pr.p, arg_min(pl.region_id, pl.start * 1000000 + pl.region_id) AS region_id,
         arg_min(pl.start, pl.start * 1000000 + pl.region_id) AS rstart
  FROM probes pr JOIN plan pl ON pl.contig = pr.pc AND pl."end" >= pr.p
  GROUP BY pr.rid, pr.p, pr.pc
),
hits AS (SELECT DISTINCT rid, region_id FROM firsts WHERE rstart <= p)
SELECT h.region_id, r.name, r.flag, r.contig, r.pos FROM hits h JOIN recs r USING (rid)
"""

ROUTE_PAIRS_SQL = _ROUTE_PAIRS_SQL

# Routed rows with every record column, for the per-region oracles.
_ROUTED_RECORDS_SQL = _ROUTE_PAIRS_SQL.replace(
    "SELECT h.region_id, r.name, r.flag, r.contig, r.pos FROM hits h", "SELECT h.region_id, r.* FROM hits h"
)

SORT_BY_REGION_SQL = f"""
WITH routed AS ({_ROUTED_RECORDS_SQL})
SELECT r.region_id,
       row_number() OVER (PARTITION BY r.region_id ORDER BY c.contig_idx NULLS FIRST, r.pos NULLS FIRST, r.name, r.flag) AS rank,
       c.contig_idx, r.pos, r.name, r.flag
FROM routed r LEFT JOIN contigs c ON r.contig = c.contig
"""

ROUTE_READS_SQL = f"""
WITH plan AS ({TILE_GENOME_SQL}),
recs AS (
  SELECT row_number() OVER () AS rid, a.* FROM alignments a JOIN contigs c ON a.contig = c.contig
  WHERE a.flag & 4 = 0
),
probes AS (
  SELECT rid, contig AS pc, pos AS p FROM recs WHERE pos IS NOT NULL
  UNION ALL SELECT rid, contig, pos + coalesce(length(seq), 0) FROM recs WHERE pos IS NOT NULL
),
firsts AS (
  SELECT pr.rid, pr.p, arg_min(pl.region_id, pl.start * 1000000 + pl.region_id) AS region_id,
         arg_min(pl.start, pl.start * 1000000 + pl.region_id) AS rstart
  FROM probes pr JOIN plan pl ON pl.contig = pr.pc AND pl."end" >= pr.p
  GROUP BY pr.rid, pr.p, pr.pc
),
hits AS (SELECT DISTINCT rid, region_id FROM firsts WHERE rstart <= p)
SELECT h.region_id, r.name, r.flag, r.contig, r.pos FROM hits h JOIN recs r USING (rid)
"""

_REF_LEN = r"coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: x::BIGINT)), 0)"

REGION_ISLANDS_SQL = f"""
WITH routed AS ({_ROUTED_RECORDS_SQL}),
spans AS (
  SELECT r.region_id, r.contig, r.pos AS s, r.pos + {_REF_LEN} - 1 AS e
  FROM routed r JOIN contigs c ON r.contig = c.contig WHERE r.pos IS NOT NULL
),
m AS (
  SELECT *, CASE WHEN max(e) OVER w IS NULL OR s > max(e) OVER w + 51 THEN 1 ELSE 0 END AS brk
  FROM spans WINDOW w AS (PARTITION BY region_id, contig ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
g AS (SELECT *, sum(brk) OVER (PARTITION BY region_id, contig ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT region_id, contig, min(s) AS start, max(e) AS "end", count(*) AS records FROM g GROUP BY region_id, contig, grp
"""

TARGETS_IN_COVERED_REGIONS_SQL = f"""
WITH iv AS ({REGION_ISLANDS_SQL}),
t AS (SELECT t.line_no, t.contig, t.start + 1 AS start, t."end" FROM targets t JOIN contigs c ON t.contig = c.contig WHERE t."end" > t.start)
SELECT iv.region_id, t.line_no, t.contig, greatest(t.start, iv.start) AS start, least(t."end", iv."end") AS "end"
FROM t JOIN iv ON t.contig = iv.contig AND t.start <= iv."end" AND iv.start <= t."end"
"""

KNOWN_SITES_PER_REGION_SQL = f"""
WITH iv AS ({REGION_ISLANDS_SQL}),
m AS (
  SELECT *, CASE WHEN max("end") OVER w IS NULL OR start - 301 >= max("end") OVER w THEN 1 ELSE 0 END AS brk
  FROM iv WINDOW w AS (PARTITION BY region_id, contig ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
g AS (SELECT *, sum(brk) OVER (PARTITION BY region_id, contig ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS grp FROM m),
merged AS (SELECT region_id, contig, greatest(min(start) - 301, 1) AS start, max("end") AS "end" FROM g GROUP BY region_id, contig, grp)
SELECT DISTINCT m.region_id, k.line_no, k.contig, k.pos, k.ref, k.alt
FROM known_sites k JOIN contigs c ON k.contig = c.contig
JOIN merged m ON m.contig = k.contig AND k.pos BETWEEN m.start AND m."end"
"""


REGION_LOAD_SQL = f"""
WITH routed AS ({_ROUTE_PAIRS_SQL})
SELECT region_id, count(*) AS records, sum(count(*)) OVER ()::BIGINT AS total FROM routed GROUP BY region_id
"""


READ_STATS_SQL = f"""
WITH routed AS ({_ROUTE_PAIRS_SQL}),
flags AS (
  SELECT a.flag, c.contig_idx AS ci, m.contig_idx AS mi FROM alignments a
  LEFT JOIN contigs c ON a.contig = c.contig LEFT JOIN contigs m ON a.mate_contig = m.contig
)
SELECT count(*) AS input,
       count(*) FILTER (WHERE flag & 4 = 0 AND (ci IS NOT NULL OR mi IS NOT NULL)) AS kept,
       count(*) FILTER (WHERE flag & 4 <> 0) AS unmapped,
       count(*) - count(*) FILTER (WHERE flag & 4 <> 0) - count(*) FILTER (WHERE flag & 4 = 0 AND (ci IS NOT NULL OR mi IS NOT NULL)) AS dropped_split,
       (SELECT count(*) FROM routed) AS routed,
       count(*) FILTER (WHERE flag & 4 = 0 AND (ci IS NOT NULL OR mi IS NOT NULL)) - (SELECT count(DISTINCT rid) FROM ({_ROUTE_PAIRS_SQL.replace("SELECT h.region_id, r.name", "SELECT h.rid, h.region_id, r.name")})) AS unrouted
FROM flags
"""

ESTIMATE_COVERAGE_SQL = r"""
WITH v AS (SELECT seq FROM reads WHERE header LIKE '@%' AND plus LIKE '+%' AND length(seq) > 0 AND length(seq) = length(qual)),
b AS (SELECT coalesce(sum(length(seq)), 0)::BIGINT AS bases FROM v),
g AS (SELECT sum(length)::BIGINT AS genome FROM contigs)
SELECT bases, genome, bases / genome AS coverage, floor(25.2 * greatest(1.0, bases / genome))::INTEGER AS target FROM b, g
"""


REGION_PLAN_DRYRUN_SQL = TILE_GENOME_SQL

AUTO_REGION_PLAN_SQL = TILE_GENOME_SQL.replace(
    "SELECT sum(length) // 25 AS l FROM contigs",
    f"SELECT sum(length) // (SELECT target FROM ({ESTIMATE_COVERAGE_SQL})) AS l FROM contigs",
)


def _plan(spark, folder, target=DEFAULT_TARGET):
    return regions.tile_genome(load(spark, folder, "contigs"), target)


def _kept(spark, folder, keep_split=True):
    return filters.filter_pairs(load(spark, folder, "alignments"), load(spark, folder, "contigs"), keep_split)


def tile_genome(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """The automatic plan for ``target`` regions."""
    return _plan(spark, folder, target)


def route_reads(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET, output: str | None = None) -> DataFrame:
    """Single-end routing of mapped records to the regions of both ends. Counts
    of unmapped and unrouted records are written to ``<output>/routing_counts``."""
    aln, c, plan = load(spark, folder, "alignments"), load(spark, folder, "contigs"), _plan(spark, folder, target)
    write_beside(stats.single_read_counts(aln, c, plan), output, "routing_counts")
    out = regions.route_reads(aln, plan, c)
    return out.select("region_id", "name", "flag", "contig", "pos")


def route_pairs(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Pair-aware routing of the records kept by the pair filter."""
    out = regions.route_pairs(_kept(spark, folder), _plan(spark, folder, target), load(spark, folder, "contigs"))
    return out.select("region_id", "name", "flag", "contig", "pos")


def region_load(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Routed records per region: the minimal end-to-end slice of the
    aligned-input job (filter, plan, route, count)."""
    return regions.region_load(route_pairs(spark, folder, target))


def read_stats(spark: SparkSession, folder: str, keep_split: bool = True) -> DataFrame:
    """Input, kept, unmapped, dropped-split, routed and unrouted counts."""
    c = load(spark, folder, "contigs")
    return stats.read_stats(load(spark, folder, "alignments"), c, _plan(spark, folder), keep_split)


def _routed_with_index(spark, folder):
    out = regions.route_pairs(_kept(spark, folder), _plan(spark, folder), load(spark, folder, "contigs"))
    return out


def sort_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records ranked by (contig_idx, pos) inside each region."""
    routed = _routed_with_index(spark, folder).select("region_id", "contig_idx", "pos", "name", "flag")
    # ties in (contig_idx, pos) may rank in any order; name and flag make
    # the numbering repeatable
    order = [F.col("contig_idx").asc_nulls_first(), F.col("pos").asc_nulls_first(), "name", "flag"]
    return rank_within(routed, ["region_id"], order).select(
        "region_id", "rank", "contig_idx", "pos", "name", "flag"
    )


def region_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Covered islands of each region's routed records, per region."""
    routed = _routed_with_index(spark, folder)
    return islands.covered_intervals(routed, load(spark, folder, "contigs"), 51, by=["region_id"])


def targets_in_covered_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, capture targets intersected with the region's islands."""
    t = load_targets(load(spark, folder, "targets"), load(spark, folder, "contigs")).select(
        "line_no", "contig", F.col("start").alias("t_start"), F.col("end").alias("t_end")
    )
    isl = region_islands(spark, folder).select(
        "region_id", "contig", F.col("start").alias("i_start"), F.col("end").alias("i_end")
    )
    j = overlap_join(isl, t, ["contig"], ("i_start", "i_end"), ("t_start", "t_end"))
    return j.select(
        "region_id", "line_no", "contig",
        F.greatest("t_start", "i_start").alias("start"), F.least("t_end", "i_end").alias("end"),
    )


def known_sites_per_region(spark: SparkSession, folder: str, pad: int = 301) -> DataFrame:
    """Per region, known sites inside the region's padded islands, sorted by
    (region_id, contig_idx, pos, line_no)."""
    c = load(spark, folder, "contigs")
    merged = islands.pad_and_merge(region_islands(spark, folder), pad, by=["region_id"])
    ks = attach_index(load(spark, folder, "known_sites"), c, "contig", "contig_idx").filter(F.col("contig_idx").isNotNull())
    width = BIN_WIDTH
    mb = merged.withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor(F.col("end") / width)))
    ).withColumnRenamed("contig", "m_contig")
    kb = ks.withColumn("_kbin", F.floor(F.col("pos") / width))
    j = kb.join(
        mb,
        (kb["contig"] == mb["m_contig"]) & (kb["_kbin"] == mb["_bin"]) & (kb["pos"] >= mb["start"]) & (kb["pos"] <= mb["end"]),
        "inner",
    )
    out = j.select("region_id", "line_no", kb["contig"].alias("contig"), "contig_idx", "pos", "ref", "alt").dropDuplicates(
        ["region_id", "line_no"]
    )
    return out.orderBy("region_id", "contig_idx", "pos", "line_no").select("region_id", "line_no", "contig", "pos", "ref", "alt")


def region_plan(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET, use_targets: bool = False) -> DataFrame:
    """The plan a run would use: tiles for ``target`` regions, or one region
    per capture target."""
    c = load(spark, folder, "contigs")
    if use_targets:
        return regions.regions_from_targets(load(spark, folder, "targets"), c)
    return regions.tile_genome(c, target)


def write_region_plan(plan: DataFrame, path: str) -> DataFrame:
    """Write the plan as an ordinary Parquet table and read it back."""
    plan.write.mode("errorifexists").parquet(path)
    return plan.sparkSession.read.parquet(path)


def region_plan_dryrun(spark: SparkSession, folder: str, target: int = DEFAULT_TARGET, use_targets: bool = False) -> DataFrame:
    """Dry run: compute and write the region plan, reading no reads."""
    out = fresh_output(spark, "region-plan")
    return write_region_plan(region_plan(spark, folder, target, use_targets), out).select(*regions.PLAN_COLUMNS)


def auto_target(reads_raw: DataFrame, contigs: DataFrame) -> int:
    """Region count derived from the measured sequencing depth."""
    return int(stats.estimate_coverage(ingest_fastq(reads_raw), contigs).first()["target"])


def auto_region_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Region plan whose size follows the measured depth."""
    c = load(spark, folder, "contigs")
    return regions.tile_genome(c, auto_target(load(spark, folder, "reads"), c))


def estimate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sequencing depth and the default region count."""
    return stats.estimate_coverage(ingest_fastq(load(spark, folder, "reads")), load(spark, folder, "contigs"))
