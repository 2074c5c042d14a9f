"""Jobs over aligned records: filters, quality handling, cleaning, duplicate
marking, coverage islands and per-gene counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import load
from strandline.functions.cigar import alignment_end, five_prime
from strandline.functions.intervals import format_interval
from strandline.operators import clean, coverage, duplicates, features, filters, islands, qualities, stats
from strandline.operators.range_join import overlap_join, points_in_intervals
from strandline.sinks.text import write_beside
from strandline.sources.dictionary import attach_index
from strandline.sources.gene_models import load_gene_models
from strandline.sources.read_groups import parse_read_groups, read_group_row
from strandline.sources.targets import load_targets

RECORD = filters.RECORD_COLUMNS

# Reference length of a CIGAR and its clips, shared by the SQL below.
_REF_LEN = r"coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: x::BIGINT)), 0)"
_LEAD = (
    r"coalesce(nullif(regexp_extract(cigar, '^(\d+)H', 1), '')::BIGINT, 0)"
    r" + coalesce(nullif(regexp_extract(cigar, '^(?:\d+H)?(\d+)S', 1), '')::BIGINT, 0)"
)
_TRAIL = (
    r"coalesce(nullif(regexp_extract(cigar, '(\d+)H$', 1), '')::BIGINT, 0)"
    r" + coalesce(nullif(regexp_extract(cigar, '(\d+)S(?:\d+H)?$', 1), '')::BIGINT, 0)"
)


def _aln(spark, folder):
    return load(spark, folder, "alignments")


def _contigs(spark, folder):
    return load(spark, folder, "contigs")


DROP_UNMAPPED_SQL = """
SELECT name, flag, contig, pos, mapq, cigar, mate_contig, mate_pos, tlen, seq, qual, read_group
FROM alignments WHERE flag & 4 = 0
"""


def drop_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment records without the unmapped bit."""
    return filters.drop_unmapped(_aln(spark, folder)).select(*RECORD)


FILTER_PAIRS_SQL = """
SELECT a.name, a.flag, a.contig, c.contig_idx, a.pos, a.mapq, a.cigar, a.mate_contig,
       m.contig_idx AS mate_contig_idx, a.mate_pos, a.tlen, a.seq, a.qual, a.read_group
FROM alignments a
LEFT JOIN contigs c ON a.contig = c.contig
LEFT JOIN contigs m ON a.mate_contig = m.contig
WHERE a.flag & 4 = 0 AND (c.contig_idx IS NOT NULL OR m.contig_idx IS NOT NULL)
"""


def filter_pairs(spark: SparkSession, folder: str, keep_split: bool = True, output: str | None = None) -> DataFrame:
    """Records kept for routing (split pairs kept by default). Counts of the
    others are written to ``<output>/filter_counts``."""
    write_beside(stats.pair_filter_counts(_aln(spark, folder), _contigs(spark, folder), keep_split), output, "filter_counts")
    out = filters.filter_pairs(_aln(spark, folder), _contigs(spark, folder), keep_split)
    return out.select(
        "name", "flag", "contig", "contig_idx", "pos", "mapq", "cigar", "mate_contig",
        "mate_contig_idx", "mate_pos", "tlen", "seq", "qual", "read_group",
    )


REBIND_CONTIGS_SQL = """
SELECT a.name, a.flag, a.contig, c.contig_idx, a.pos, a.mate_contig, m.contig_idx AS mate_contig_idx, a.mate_pos
FROM alignments a
LEFT JOIN contigs c ON a.contig = c.contig
LEFT JOIN contigs m ON a.mate_contig = m.contig
"""


def rebind_contigs(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with dictionary indexes for contig and mate contig."""
    out = filters.rebind_contigs(_aln(spark, folder), _contigs(spark, folder))
    return out.select("name", "flag", "contig", "contig_idx", "pos", "mate_contig", "mate_contig_idx", "mate_pos")


ALIGNMENT_ENDS_SQL = f"""
SELECT name, flag, contig, pos, cigar, pos + {_REF_LEN} - 1 AS "end",
       CASE WHEN flag & 16 <> 0 THEN pos + {_REF_LEN} - 1 + {_TRAIL} ELSE pos - ({_LEAD}) END AS five_prime
FROM alignments WHERE pos IS NOT NULL AND cigar IS NOT NULL
"""


def alignment_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment end and unclipped 5' position of each placed record."""
    a = _aln(spark, folder).filter(F.col("pos").isNotNull() & F.col("cigar").isNotNull())
    return a.select(
        "name", "flag", "contig", "pos", "cigar",
        alignment_end("pos", "cigar").alias("end"),
        five_prime("pos", "cigar", "flag").alias("five_prime"),
    )


FLAG_CENSUS_SQL = """
WITH bits AS (SELECT (1 << i)::INTEGER AS bit FROM range(12) t(i))
SELECT a.read_group, b.bit, count(*) FILTER (WHERE a.flag & b.bit <> 0) AS records, count(*) AS total
FROM alignments a, bits b GROUP BY a.read_group, b.bit
"""


def flag_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per read group, records carrying each of the 12 flag bits."""
    return stats.flag_census(_aln(spark, folder))


DETECT_QUALITY_ENCODING_SQL = """
SELECT read_group, (max(mx) - 33)::INTEGER AS max_quality,
       CASE WHEN max(mx) - 33 > 60 THEN 'phred64' ELSE 'phred33' END AS encoding
FROM (SELECT read_group, (SELECT max(ascii(c)) FROM unnest(string_split(qual, '')) t(c)) AS mx FROM alignments)
GROUP BY read_group
"""


def detect_quality_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Phred+33 or Phred+64 per read group."""
    return qualities.detect_quality_encoding(_aln(spark, folder))


_ENCODINGS_SQL = """
SELECT read_group, max((SELECT max(ascii(c)) FROM unnest(string_split(qual, '')) t(c))) - 33 > 60 AS is64
FROM alignments GROUP BY read_group
"""

FIX_QUALITIES_SQL = f"""
WITH enc AS ({_ENCODINGS_SQL})
SELECT a.name, a.flag, a.contig, a.pos, a.mapq, a.cigar, a.mate_contig, a.mate_pos, a.tlen, a.seq,
       CASE WHEN e.is64 AND a.qual IS NOT NULL
            THEN (SELECT string_agg(chr(ascii(c) - 31), '' ORDER BY i) FROM unnest(string_split(a.qual, '')) WITH ORDINALITY t(c, i))
            ELSE a.qual END AS qual,
       a.read_group
FROM alignments a JOIN enc e ON a.read_group IS NOT DISTINCT FROM e.read_group
WHERE NOT (coalesce(e.is64, false) AND a.qual IS NOT NULL AND regexp_matches(a.qual, '[!-?]'))
"""

QUARANTINE_BAD_QUALITIES_SQL = f"""
WITH enc AS ({_ENCODINGS_SQL})
SELECT a.name, a.flag, a.read_group,
       CASE WHEN a.seq IS NOT NULL AND a.qual IS NOT NULL AND length(a.seq) <> length(a.qual) THEN 'length_mismatch'
            ELSE 'negative_quality' END AS reason
FROM alignments a JOIN enc e ON a.read_group IS NOT DISTINCT FROM e.read_group
WHERE (a.seq IS NOT NULL AND a.qual IS NOT NULL AND length(a.seq) <> length(a.qual))
   OR (coalesce(e.is64, false) AND a.qual IS NOT NULL AND regexp_matches(a.qual, '[!-?]'))
"""


def fix_qualities(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Records with Phred+64 groups converted to Phred+33; unconvertible
    records are written to ``<output>/quality_rejects`` instead."""
    aln = _aln(spark, folder)
    encodings = qualities.detected_encodings(aln)
    write_beside(qualities.fix_quality_rejects(aln, encodings), output, "quality_rejects")
    return qualities.fix_qualities(aln, encodings).select(*RECORD)


def quarantine_bad_qualities(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose qualities cannot be prepared, with the reason."""
    return qualities.quarantine_bad_qualities(_aln(spark, folder)).select("name", "flag", "read_group", "reason")


DECODE_QUALITIES_SQL = f"""
WITH f AS ({FIX_QUALITIES_SQL}),
q AS (SELECT f.read_group, ascii(c) - 33 AS v FROM f, unnest(string_split(f.qual, '')) t(c) WHERE f.qual IS NOT NULL)
SELECT g.read_group, coalesce(count(q.v), 0)::BIGINT AS bases, avg(q.v) AS mean_quality,
       (count(q.v) FILTER (WHERE q.v >= 30))::DOUBLE / nullif(count(q.v), 0) AS q30_fraction
FROM (SELECT DISTINCT read_group FROM f) g LEFT JOIN q ON g.read_group IS NOT DISTINCT FROM q.read_group
GROUP BY g.read_group
"""


def decode_qualities(spark: SparkSession, folder: str) -> DataFrame:
    """Quality summary per read group after conversion to Phred+33."""
    return qualities.decode_qualities(qualities.fix_qualities(_aln(spark, folder)))


def clean_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Records soft-clipped at contig ends, unmapped records at MAPQ 0."""
    return clean.clean_alignments(_aln(spark, folder), _contigs(spark, folder)).select(*RECORD)


SET_READ_GROUP_SQL = """
SELECT name, flag, contig, pos, mapq, cigar, mate_contig, mate_pos, tlen, seq, qual, 'GROUP1' AS read_group
FROM alignments
"""


def set_read_group(
    spark: SparkSession,
    folder: str,
    id: str = "GROUP1",
    library: str = "LIB1",
    platform: str = "ILLUMINA",
    unit: str = "UNIT1",
    sample: str = "SAMPLE1",
    output: str | None = None,
) -> DataFrame:
    """Every record stamped with one read group, which ``<output>/read_groups``
    describes."""
    write_beside(read_group_row(spark, id, library, platform, unit, sample), output, "read_groups")
    return stamp_read_group(_aln(spark, folder), id).select(*RECORD)


def stamp_read_group(aln: DataFrame, id: str) -> DataFrame:
    """Set ``read_group`` of every record to ``id``."""
    return aln.withColumn("read_group", F.lit(id))


_LB = "\\t(?i:LB):([^\\t]*)"

_DUPLICATE_CTES = f"""
WITH rgl AS (
  SELECT id AS rg, coalesce(CASE WHEN regexp_matches(header_line, '{_LB}') THEN regexp_extract(header_line, '{_LB}', 1) END, id) AS library
  FROM read_groups
),
a AS (SELECT row_number() OVER () AS rid, * FROM alignments),
p AS (
  SELECT a.rid, a.name, a.flag, a.contig, a.pos, a.cigar, r.library,
         {{'c': a.contig,
           'a': CASE WHEN a.flag & 16 <> 0 THEN a.pos + {_REF_LEN} - 1 + {_TRAIL} ELSE a.pos - ({_LEAD}) END,
           'r': a.flag & 16 <> 0}} AS e,
         coalesce((SELECT sum(ascii(c) - 33) FROM unnest(string_split(a.qual, '')) t(c) WHERE ascii(c) - 33 >= 15), 0) AS score
  FROM a LEFT JOIN rgl r ON a.read_group = r.rg
  WHERE a.flag & 2308 = 0 AND a.contig IS NOT NULL AND a.pos IS NOT NULL AND a.cigar IS NOT NULL
),
names AS (
  SELECT name,
         max(CASE WHEN flag & 64 <> 0 THEN {{'e': e, 's': score, 'l': library}} END) AS m1,
         max(CASE WHEN flag & 128 <> 0 THEN {{'e': e, 's': score, 'l': library}} END) AS m2
  FROM p GROUP BY name
),
p2 AS (SELECT p.*, n.m1, n.m2, n.m1 IS NOT NULL AND n.m2 IS NOT NULL AS pair FROM p JOIN names n USING (name)),
pairs AS (
  SELECT DISTINCT name, m1.l AS library,
         CASE WHEN m1.e <= m2.e THEN m1.e ELSE m2.e END AS lo,
         CASE WHEN m1.e <= m2.e THEN m2.e ELSE m1.e END AS hi,
         m1.s + m2.s AS score
  FROM p2 WHERE pair AND flag & 64 <> 0
),
pair_win AS (
  SELECT name FROM (
    SELECT name, row_number() OVER (PARTITION BY library, lo, hi ORDER BY score DESC, name) AS rn FROM pairs
  ) WHERE rn = 1
),
pair_ends AS (SELECT DISTINCT m1.l AS library, e FROM p2 WHERE pair),
frags AS (SELECT * FROM p2 WHERE NOT pair),
frag_win AS (
  SELECT name, flag, pos, cigar FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.library, f.e ORDER BY f.score DESC, f.name, f.flag, f.pos, f.cigar) AS rn
    FROM frags f
    WHERE NOT EXISTS (SELECT 1 FROM pair_ends pe WHERE pe.library IS NOT DISTINCT FROM f.library AND pe.e = f.e)
  ) WHERE rn = 1
),
dup AS (
  SELECT p2.rid,
         CASE WHEN p2.pair THEN p2.name NOT IN (SELECT name FROM pair_win)
              ELSE NOT EXISTS (SELECT 1 FROM frag_win w WHERE w.name = p2.name AND w.flag = p2.flag AND w.pos = p2.pos AND w.cigar = p2.cigar)
         END AS d
  FROM p2
)
"""

MARK_DUPLICATES_SQL = _DUPLICATE_CTES + """
SELECT a.name, ((a.flag & ~1024) | CASE WHEN coalesce(dup.d, false) THEN 1024 ELSE 0 END)::INTEGER AS flag,
       a.contig, a.pos, a.read_group, coalesce(dup.d, false) AS duplicate
FROM a LEFT JOIN dup USING (rid)
"""


def mark_duplicates(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every record with duplicates flagged (bit 1024). Counts per library are
    written to ``<output>/duplicate_metrics``."""
    rg = parse_read_groups(load(spark, folder, "read_groups"))
    out, metrics = duplicates.mark_duplicates_with_metrics(_aln(spark, folder), rg)
    write_beside(metrics, output, "duplicate_metrics")
    return out.select("name", "flag", "contig", "pos", "read_group", ((F.col("flag").bitwiseAND(F.lit(1024))) != 0).alias("duplicate"))


DUPLICATE_METRICS_SQL = _DUPLICATE_CTES + """
, units AS (
  SELECT DISTINCT m1.l AS library, name, 1 AS is_pair, NULL::INTEGER AS flag, NULL::BIGINT AS pos, NULL AS cigar,
         name NOT IN (SELECT name FROM pair_win) AS d
  FROM p2 WHERE pair AND flag & 64 <> 0
  UNION
  SELECT DISTINCT f.library, f.name, 0, f.flag, f.pos, f.cigar,
         NOT EXISTS (SELECT 1 FROM frag_win w WHERE w.name = f.name AND w.flag = f.flag AND w.pos = f.pos AND w.cigar = f.cigar)
  FROM frags f
), m AS (
  SELECT library,
         count(*) FILTER (WHERE is_pair = 1) AS pairs, count(*) FILTER (WHERE is_pair = 1 AND d) AS dup_pairs,
         count(*) FILTER (WHERE is_pair = 0) AS fragments, count(*) FILTER (WHERE is_pair = 0 AND d) AS dup_fragments
  FROM units GROUP BY library
)
SELECT library, pairs, dup_pairs, fragments, dup_fragments,
       (dup_fragments + 2 * dup_pairs)::DOUBLE / nullif(fragments + 2 * pairs, 0) AS rate
FROM m
"""


def duplicate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-library duplicate counts and rate."""
    rg = parse_read_groups(load(spark, folder, "read_groups"))
    return duplicates.duplicate_metrics(_aln(spark, folder), rg).select(
        "library", "pairs", "dup_pairs", "fragments", "dup_fragments", "rate"
    )


COVERED_INTERVALS_SQL = f"""
WITH spans AS (
  SELECT a.contig, c.contig_idx, a.pos AS s, a.pos + {_REF_LEN} - 1 AS e
  FROM alignments a JOIN contigs c ON a.contig = c.contig
  WHERE a.flag & 4 = 0 AND a.pos IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN max(e) OVER (PARTITION BY contig ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                  OR s > max(e) OVER (PARTITION BY contig ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 51
             THEN 1 ELSE 0 END AS brk
  FROM spans
), grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY contig ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM marked
)
SELECT contig, min(s) AS start, max(e) AS "end", count(*) AS records FROM grouped GROUP BY contig, g
"""


def covered_intervals(spark: SparkSession, folder: str, gap: int = 51) -> DataFrame:
    """Covered islands of mapped records over the whole genome."""
    return islands.covered_intervals(_aln(spark, folder), _contigs(spark, folder), gap)


PAD_AND_MERGE_SQL = f"""
WITH iv AS ({COVERED_INTERVALS_SQL}),
m AS (
  SELECT *, CASE WHEN max("end") OVER w IS NULL OR start - 301 >= max("end") OVER w THEN 1 ELSE 0 END AS brk
  FROM iv WINDOW w AS (PARTITION BY contig ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
g AS (SELECT *, sum(brk) OVER (PARTITION BY contig ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT contig, greatest(min(start) - 301, 1) AS start, max("end") AS "end" FROM g GROUP BY contig, grp
"""

FORMAT_INTERVALS_SQL = f"""
SELECT contig, start, contig || chr(9) || (start - 1)::VARCHAR || chr(9) || "end"::VARCHAR AS bed,
       contig || ':' || start::VARCHAR || '-' || "end"::VARCHAR AS list
FROM ({COVERED_INTERVALS_SQL})
"""

INTERSECT_TARGETS_SQL = f"""
WITH iv AS ({COVERED_INTERVALS_SQL}),
t AS (SELECT t.line_no, t.contig, t.start + 1 AS start, t."end" FROM targets t JOIN contigs c ON t.contig = c.contig WHERE t."end" > t.start)
SELECT t.line_no, t.contig, greatest(t.start, iv.start) AS start, least(t."end", iv."end") AS "end"
FROM t JOIN iv ON t.contig = iv.contig AND t.start <= iv."end" AND iv.start <= t."end"
"""

FILTER_KNOWN_SITES_SQL = f"""
WITH m AS ({PAD_AND_MERGE_SQL})
SELECT k.line_no, k.contig, c.contig_idx, k.pos, k.id, k.ref, k.alt
FROM known_sites k JOIN contigs c ON k.contig = c.contig
WHERE EXISTS (SELECT 1 FROM m WHERE m.contig = k.contig AND k.pos BETWEEN m.start AND m."end")
"""


def pad_and_merge(spark: SparkSession, folder: str, pad: int = 301) -> DataFrame:
    """Covered islands padded on the left and merged."""
    return islands.pad_and_merge(covered_intervals(spark, folder), pad)


def format_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Covered islands as BED text and as contig:start-end text."""
    iv = covered_intervals(spark, folder)
    return iv.select(
        "contig", "start",
        format_interval("contig", "start", "end", "bed").alias("bed"),
        format_interval("contig", "start", "end", "list").alias("list"),
    )


def intersect_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping parts of capture targets and covered islands."""
    t = load_targets(load(spark, folder, "targets"), _contigs(spark, folder)).select(
        "line_no", "contig", F.col("start").alias("t_start"), F.col("end").alias("t_end")
    )
    iv = covered_intervals(spark, folder).select("contig", F.col("start").alias("i_start"), F.col("end").alias("i_end"))
    j = overlap_join(iv, t, ["contig"], ("i_start", "i_end"), ("t_start", "t_end"))
    return j.select(
        "line_no", "contig",
        F.greatest("t_start", "i_start").alias("start"),
        F.least("t_end", "i_end").alias("end"),
    )


def filter_known_sites(spark: SparkSession, folder: str, pad: int = 301) -> DataFrame:
    """Known sites inside padded covered islands, in dictionary order."""
    merged = pad_and_merge(spark, folder, pad)
    ks = attach_index(load(spark, folder, "known_sites"), _contigs(spark, folder), "contig", "contig_idx")
    ks = ks.filter(F.col("contig_idx").isNotNull())
    kept = points_in_intervals(ks, merged, ["contig"], "pos", ("start", "end"))
    return kept.select("line_no", "contig", "contig_idx", "pos", "id", "ref", "alt").orderBy("contig_idx", "pos", "line_no")


COUNT_FEATURES_SQL = r"""
WITH exons AS (
  SELECT g.contig, g.start, g."end", regexp_extract(g.attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) AS gene_id
  FROM gene_models g
  WHERE g.feature_type = 'exon' AND regexp_matches(g.attributes, '(?:^|;)\s*gene_id\s+"[^"]*"')
),
r AS (
  SELECT row_number() OVER () AS rid, name, CASE WHEN flag & 128 <> 0 THEN 2 ELSE 1 END AS mate_bit, contig, pos, cigar, mapq
  FROM alignments WHERE flag & 2308 = 0
),
conf AS (SELECT name, max(mapq) >= 10 AS ok FROM r GROUP BY name),
ops0 AS (
  SELECT rid, name, mate_bit, contig, pos, regexp_extract_all(cigar, '(\d+[MIDNSHP=X])') AS items
  FROM r WHERE pos IS NOT NULL AND cigar IS NOT NULL AND contig IS NOT NULL
),
ops1 AS (SELECT *, unnest(generate_series(1, len(items))) AS i FROM ops0 WHERE len(items) > 0),
ops AS (
  SELECT rid, name, mate_bit, contig, pos, i, items[i] AS item,
         CAST(regexp_extract(items[i], '^(\d+)', 1) AS BIGINT) AS n, substr(items[i], length(items[i]), 1) AS op
  FROM ops1
),
placed AS (
  SELECT *, pos + coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
                    OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ref_at,
         coalesce(sum(CASE WHEN op = 'N' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM ops
),
firsts AS (
  SELECT rid, seg, min(ref_at) AS bstart FROM placed WHERE op IN ('M', '=', 'X') GROUP BY rid, seg
),
blocks AS (
  SELECT p.rid, any_value(p.name) AS name, any_value(p.mate_bit) AS mate_bit, any_value(p.contig) AS contig,
         f.bstart, max(p.ref_at + p.n - 1) AS bend
  FROM placed p JOIN firsts f ON p.rid = f.rid AND p.seg = f.seg
  WHERE p.op IN ('M', '=', 'X', 'D') AND p.ref_at >= f.bstart
  GROUP BY p.rid, p.seg, f.bstart
),
hits AS (
  SELECT DISTINCT b.name, b.mate_bit, e.gene_id
  FROM blocks b JOIN exons e ON b.contig = e.contig AND b.bstart <= e."end" AND e.start <= b.bend
),
per_gene AS (SELECT name, gene_id, bit_or(mate_bit) AS mates FROM hits GROUP BY name, gene_id),
per_frag AS (
  SELECT name,
         count(*) FILTER (WHERE mates = 3) AS n_both, count(*) AS n_any,
         max(gene_id) FILTER (WHERE mates = 3) AS g_both, max(gene_id) AS g_any
  FROM per_gene GROUP BY name
),
chosen AS (
  SELECT CASE WHEN n_both = 1 THEN g_both WHEN n_both = 0 AND n_any = 1 THEN g_any END AS gene_id
  FROM per_frag JOIN conf USING (name) WHERE conf.ok
),
counted AS (SELECT gene_id, count(*) AS c FROM chosen WHERE gene_id IS NOT NULL GROUP BY gene_id)
SELECT g.gene_id, coalesce(c.c, 0)::BIGINT AS count
FROM (SELECT DISTINCT gene_id FROM exons) g LEFT JOIN counted c USING (gene_id)
"""


def count_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fragments per gene over exon features (unstranded, MAPQ 10)."""
    exons = load_gene_models(load(spark, folder, "gene_models"), _contigs(spark, folder))
    return features.count_features(_aln(spark, folder), exons)


def target_coverage(spark: SparkSession, folder: str, min_depth: int = coverage.MIN_DEPTH) -> DataFrame:
    """Depth over each capture target, without duplicates."""
    contigs = _contigs(spark, folder)
    marked = duplicates.mark_duplicates(_aln(spark, folder), parse_read_groups(load(spark, folder, "read_groups")))
    return coverage.target_coverage(marked, load_targets(load(spark, folder, "targets"), contigs), contigs, min_depth)
