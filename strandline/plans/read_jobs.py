"""Jobs over raw reads and raw SAM text, and the text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import fresh_output, load
from strandline.sinks.fastq import write_fastq
from strandline.sinks.intervals import write_intervals as _write_intervals
from strandline.sinks.sam import write_sam
from strandline.sinks.text import write_beside, write_table
from strandline.sources.bam import header_read_groups, read_bam
from strandline.sources.dictionary import attach_index
from strandline.sources.fastq import fastq_quarantine, ingest_fastq as _ingest_fastq
from strandline.sources.sam import ingest_sam_text as _ingest_sam_text
from strandline.sources.sam import sam_header_lines, sam_quarantine
from strandline.sources.targets import load_targets

INGEST_FASTQ_SQL = r"""
WITH v AS (
  SELECT file, ordinal, regexp_replace(regexp_extract(header, '^@(\S*)', 1), '/[12]$', '') AS name, seq, qual
  FROM reads
  WHERE header LIKE '@%' AND plus LIKE '+%' AND length(seq) > 0 AND length(seq) = length(qual)
), f AS (
  SELECT *, count(*) OVER (PARTITION BY file, ordinal // 2) AS n,
         count(DISTINCT name) OVER (PARTITION BY file, ordinal // 2) AS names
  FROM v
)
SELECT file, ordinal, name, CASE WHEN n = 2 AND names = 1 THEN (ordinal % 2 + 1)::INTEGER ELSE 0 END AS mate, seq, qual
FROM f
"""


def ingest_fastq(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate FASTQ records, pair mates and write the typed reads table;
    malformed records are written aside with the reason."""
    raw = load(spark, folder, "reads")
    typed = _ingest_fastq(raw)
    out = output or fresh_output(spark, "reads")
    write_table(typed, f"{out}/reads", "parquet")
    write_table(fastq_quarantine(raw), f"{out}/quarantine", "parquet")
    return spark.read.parquet(f"{out}/reads")


def _int_field(i: int, kind: str) -> str:
    return f"regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS {kind}) IS NOT NULL"


INGEST_SAM_TEXT_SQL = f"""
WITH l AS (
  SELECT file, line_no, string_split(line, chr(9)) AS f FROM sam_lines
  WHERE length(line) > 0 AND NOT starts_with(line, '@')
),
good AS (
  SELECT * FROM l
  WHERE len(f) >= 11 AND {_int_field(2, "INTEGER")} AND {_int_field(4, "BIGINT")} AND {_int_field(5, "INTEGER")}
    AND {_int_field(8, "BIGINT")} AND {_int_field(9, "BIGINT")}
    AND NOT (f[10] <> '*' AND f[11] <> '*' AND length(f[10]) <> length(f[11]))
),
parsed AS (
  SELECT *, list_transform(f[12:], lambda t: {{
      'tag': split_part(t, ':', 1),
      'type': coalesce(string_split(t, ':')[2], ''),
      'value': CASE WHEN len(string_split(t, ':')) >= 3
                    THEN substr(t, length(split_part(t, ':', 1)) + length(split_part(t, ':', 2)) + 3) ELSE '' END
  }}) AS opt
  FROM good
)
SELECT p.file, p.line_no, f[1] AS name, CAST(f[2] AS INTEGER) AS flag, nullif(f[3], '*') AS contig, c.contig_idx,
       nullif(CAST(f[4] AS BIGINT), 0) AS pos, CAST(f[5] AS INTEGER) AS mapq, nullif(f[6], '*') AS cigar,
       CASE WHEN f[7] = '=' THEN nullif(f[3], '*') ELSE nullif(f[7], '*') END AS mate_contig,
       nullif(CAST(f[8] AS BIGINT), 0) AS mate_pos, CAST(f[9] AS BIGINT) AS tlen,
       nullif(f[10], '*') AS seq, nullif(f[11], '*') AS qual,
       list_filter(opt, lambda x: x.tag = 'RG' AND x.type = 'Z')[1].value AS read_group,
       list_filter(opt, lambda x: NOT (x.tag = 'RG' AND x.type = 'Z')) AS tags
FROM parsed p LEFT JOIN contigs c ON nullif(p.f[3], '*') = c.contig
"""


def _sam_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_sam_text(load(spark, folder, "sam_lines"), load(spark, folder, "contigs"))


def ingest_sam_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse SAM text into typed records; unparsable lines and each file's
    @SQ/@RG header lines are written aside."""
    lines = load(spark, folder, "sam_lines")
    typed = _ingest_sam_text(lines, load(spark, folder, "contigs"))
    out = output or fresh_output(spark, "sam-ingest")
    write_table(typed, f"{out}/alignments", "parquet")
    write_table(sam_quarantine(lines), f"{out}/quarantine", "parquet")
    write_table(sam_header_lines(lines), f"{out}/headers", "parquet")
    return spark.read.parquet(f"{out}/alignments")


WRITE_MATE_FASTQ_SQL = f"""
WITH r AS ({INGEST_FASTQ_SQL})
SELECT mate AS output, row_number() OVER (PARTITION BY mate ORDER BY file, ordinal) - 1 AS rank, name,
       '@' || name || chr(10) || seq || chr(10) || '+' || chr(10) || qual AS text
FROM r
"""


def write_mate_fastq(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed reads written as mate-1, mate-2 and unpaired FASTQ outputs."""
    reads = _ingest_fastq(load(spark, folder, "reads"))
    return write_fastq(reads, output or fresh_output(spark, "fastq"))


WRITE_SAM_TEXT_SQL = """
WITH hdr AS (
  SELECT 0::BIGINT AS k, '@HD' || chr(9) || 'VN:1.6' AS line
  UNION ALL SELECT contig_idx + 1, '@SQ' || chr(9) || 'SN:' || contig || chr(9) || 'LN:' || length::VARCHAR FROM contigs
  UNION ALL SELECT 4294967296 + row_number() OVER (ORDER BY id), header_line FROM read_groups
),
h AS (SELECT row_number() OVER (ORDER BY k) AS line_no, line FROM hdr),
n AS (SELECT count(*) AS n FROM h),
rec AS (
  SELECT c.contig_idx, a.pos, a.name, a.flag,
         concat_ws(chr(9), a.name, a.flag::VARCHAR, coalesce(a.contig, '*'), coalesce(a.pos::VARCHAR, '0'),
                   a.mapq::VARCHAR, coalesce(a.cigar, '*'),
                   CASE WHEN a.mate_contig IS NULL THEN '*' WHEN a.mate_contig = a.contig THEN '=' ELSE a.mate_contig END,
                   coalesce(a.mate_pos::VARCHAR, '0'), a.tlen::VARCHAR, coalesce(a.seq, '*'), coalesce(a.qual, '*'))
         || CASE WHEN a.read_group IS NOT NULL THEN chr(9) || 'RG:Z:' || a.read_group ELSE '' END
         || CASE WHEN len(a.tags) > 0
                 THEN chr(9) || array_to_string(list_transform(a.tags, lambda t: t.tag || ':' || t."type" || ':' || t.value), chr(9))
                 ELSE '' END AS line
  FROM alignments a LEFT JOIN contigs c ON a.contig = c.contig
)
SELECT line_no, line FROM h
UNION ALL
SELECT n.n + row_number() OVER (ORDER BY contig_idx NULLS LAST, pos NULLS LAST, name, flag, line), line FROM rec, n
"""


def write_sam_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Alignments exported as SAM text with the dictionary and read groups
    in the header of every part."""
    return write_sam(
        load(spark, folder, "alignments"),
        load(spark, folder, "contigs"),
        load(spark, folder, "read_groups"),
        output or fresh_output(spark, "sam"),
    )


WRITE_INTERVALS_SQL = """
SELECT t.line_no, t.contig || chr(9) || t.start::VARCHAR || chr(9) || t."end"::VARCHAR AS line
FROM targets t JOIN contigs c ON t.contig = c.contig WHERE t."end" > t.start
"""


def write_intervals(spark: SparkSession, folder: str, style: str = "bed", output: str | None = None) -> DataFrame:
    """Capture targets exported as BED lines or a contig:start-end list."""
    t = load_targets(load(spark, folder, "targets"), load(spark, folder, "contigs"))
    return _write_intervals(t, output or fresh_output(spark, "intervals"), style)


def ingest_bam(spark: SparkSession, path: str, contigs: DataFrame, output: str | None = None) -> DataFrame:
    """Records of all BAM files that ``path`` names, with the index of their contig
    in the dictionary ``contigs`` (null for other names). The files' own
    dictionaries and read groups are written to ``<output>/dictionary`` and
    ``<output>/read_groups``."""
    found = read_bam(spark, path)
    write_beside(found.headers.select("file", F.posexplode("contigs").alias("ref_id", "c")).select("file", "ref_id", "c.*"), output, "dictionary")
    write_beside(header_read_groups(found.headers), output, "read_groups")
    columns = ["name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual", "read_group", "contig_idx", "tags"]
    return attach_index(found.records, contigs, "contig", "contig_idx").select(*columns)
