"""Jobs that combine per-shard outputs: variant calls, gene counts and
splice junctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import fresh_output, load
from strandline.operators import coding, counts, variants
from strandline.sinks.text import write_lines, write_table
from strandline.sources.counts import parse_count_lines as _parse_count_lines
from strandline.sources.counts import skipped_count_lines
from strandline.sources.fastq import ingest_fastq
from strandline.sources.gene_models import load_coding_lines, load_gene_models
from strandline.sources.junctions import load_junctions

_ALT = "array_to_string(alt, ',')"

SORT_VARIANTS_SQL = f"""
SELECT row_number() OVER (ORDER BY c.contig_idx NULLS LAST, v.contig, v.pos, v.ref, {_ALT}, v.shard, v.qual DESC NULLS LAST) AS rank,
       v.contig, c.contig_idx, v.pos, v.ref, v.alt, v.qual, v.shard
FROM variant_calls v LEFT JOIN contigs c ON v.contig = c.contig
"""

BEST_VARIANTS_SQL = f"""
SELECT contig, pos, ref, alt, qual, filter, shard FROM (
  SELECT *, row_number() OVER (PARTITION BY contig, pos
                               ORDER BY qual DESC NULLS LAST, ref, {_ALT}, shard) AS rn
  FROM variant_calls) WHERE rn = 1
"""

MERGE_VARIANTS_SQL = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY contig, pos
                                 ORDER BY qual DESC NULLS LAST, ref, {_ALT}, shard) AS rn
    FROM variant_calls) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY c.contig_idx NULLS LAST, b.contig, b.pos, b.ref, array_to_string(b.alt, ','), b.shard, b.qual DESC NULLS LAST) AS rank,
       b.contig, b.pos, b.ref, b.alt, b.qual, b.shard
FROM best b LEFT JOIN contigs c ON b.contig = c.contig
"""

COMBINE_VARIANT_SHARDS_SQL = f"""
SELECT contig, pos, id, ref, alt, qual, filter, info, format, samples, shard FROM (
  SELECT *, row_number() OVER (PARTITION BY contig, pos
                               ORDER BY qual DESC NULLS LAST, ref, {_ALT}, shard) AS rn
  FROM variant_calls) WHERE rn = 1
"""

PARSE_COUNT_LINES_SQL = r"""
WITH l AS (SELECT shard, line_no, regexp_replace(line, '\r$', '') AS line FROM count_lines),
f AS (SELECT shard, line_no, split_part(line, chr(9), 1) AS feature_id,
             string_split(line, chr(9))[-1] AS last FROM l)
SELECT shard, line_no, feature_id, TRY_CAST(last AS INTEGER)::BIGINT AS count
FROM f WHERE regexp_full_match(last, '-?[0-9]+') AND TRY_CAST(last AS INTEGER) IS NOT NULL
"""

MERGE_COUNTS_SQL = f"""
SELECT feature_id, greatest(max(count), 0)::BIGINT AS count FROM ({PARSE_COUNT_LINES_SQL}) GROUP BY feature_id
"""

COMBINE_COUNT_SHARDS_SQL = MERGE_COUNTS_SQL

MERGE_JUNCTIONS_SQL = """
SELECT contig, start, "end", strand, motif, annotated, unique_reads, multi_reads, max_overhang, 1::BIGINT AS shards
FROM splice_junctions
"""


def sort_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every call ranked in dictionary order, then position."""
    out = variants.sort_variants(load(spark, folder, "variant_calls"), load(spark, folder, "contigs"))
    return out.select("rank", "contig", "contig_idx", "pos", "ref", "alt", "qual", "shard")


def best_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-quality call per contig and position."""
    out = variants.best_variants(load(spark, folder, "variant_calls"))
    return out.select("contig", "pos", "ref", "alt", "qual", "filter", "shard")


def merge_variants(spark: SparkSession, folder: str, report_all: bool = False) -> DataFrame:
    """All calls, or the best per locus, ranked in sort order."""
    out = variants.merge_variants(load(spark, folder, "variant_calls"), load(spark, folder, "contigs"), report_all)
    return out.select("rank", "contig", "pos", "ref", "alt", "qual", "shard")


VCF_COLUMNS = ["contig", "pos", "id", "ref", "alt", "qual", "filter", "info", "format", "samples", "shard"]


def first_header(headers: DataFrame) -> DataFrame:
    """Header lines (``line_no, line``) of the first shard, as they are."""
    first = headers.agg(F.min("shard").alias("shard"))
    return headers.join(F.broadcast(first), "shard").select("line_no", "line")


def vcf_line(df: DataFrame) -> F.Column:
    """One VCF body line; nulls are written '.'."""
    def dot(c):
        return F.coalesce(c.cast("string"), F.lit("."))

    return F.concat_ws(
        "\t",
        F.col("contig"), F.col("pos").cast("string"), dot(F.col("id")), F.col("ref"),
        F.array_join("alt", ","), dot(F.col("qual")), dot(F.col("filter")), dot(F.col("info")),
        dot(F.col("format")), F.array_join(F.coalesce(F.col("samples"), F.array().cast("array<string>")), "\t"),
    )


def combine_variant_shards(spark: SparkSession, folder: str, report_all: bool = False, output: str | None = None) -> DataFrame:
    """Combine VCF call shards into one sorted call set (best call per locus
    unless ``report_all``), write it as VCF text in sorted parts under the
    first shard's header, and return the chosen rows."""
    contigs = load(spark, folder, "contigs")
    calls = load(spark, folder, "variant_calls")
    chosen = calls.dropDuplicates() if report_all else variants.best_variants(calls)
    ranked = variants.sort_variants(chosen, contigs)
    out = output or fresh_output(spark, "combined-calls")
    body = ranked.select((F.col("rank") + (1 << 41)).alias("line_no"), vcf_line(ranked).alias("line"))
    write_lines(first_header(load(spark, folder, "variant_headers")).unionByName(body), out)
    return ranked.select(*VCF_COLUMNS)


ANNOTATE_VARIANTS_SQL = rf"""
WITH calls AS ({BEST_VARIANTS_SQL}),
known AS (
  SELECT c.contig, c.pos, list_sort(list(DISTINCT k.id)) AS ids
  FROM calls c JOIN known_sites k ON k.contig = c.contig AND k.pos = c.pos AND upper(k.ref) = upper(c.ref)
  WHERE k.id IS NOT NULL
    AND list_has_any(list_transform(k.alt, lambda x: upper(x)), list_transform(c.alt, lambda x: upper(x)))
  GROUP BY c.contig, c.pos),
exons AS (
  SELECT contig, start, "end", regexp_extract(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) AS gene_id
  FROM gene_models
  WHERE feature_type = 'exon' AND regexp_matches(attributes, '(?:^|;)\s*gene_id\s+"[^"]*"')),
hit AS (
  SELECT c.contig, c.pos, list_sort(list(DISTINCT e.gene_id)) AS genes
  FROM calls c JOIN exons e ON e.contig = c.contig AND e.start <= c.pos + length(c.ref) - 1 AND e."end" >= c.pos
  GROUP BY c.contig, c.pos)
SELECT c.contig, c.pos, c.ref, c.alt, c.qual, coalesce(k.ids, []) AS known_ids, coalesce(h.genes, []) AS genes
FROM calls c LEFT JOIN known k ON k.contig = c.contig AND k.pos = c.pos
LEFT JOIN hit h ON h.contig = c.contig AND h.pos = c.pos
"""


def annotate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The best call per locus with the known sites it matches and the genes
    whose exons it touches."""
    calls = variants.best_variants(load(spark, folder, "variant_calls")).select("contig", "pos", "ref", "alt", "qual")
    exons = load_gene_models(load(spark, folder, "gene_models"), load(spark, folder, "contigs"))
    return variants.annotate_variants(calls, load(spark, folder, "known_sites"), exons)


# Every coding base is a row here, numbered along its transcript.
CODING_EFFECTS_SQL = rf"""
WITH code AS (
  SELECT a || b || c AS codon,
         'FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG'[16 * strpos('TCAG', a) + 4 * strpos('TCAG', b) + strpos('TCAG', c) - 20] AS aa
  FROM unnest(['T', 'C', 'A', 'G']) x(a), unnest(['T', 'C', 'A', 'G']) y(b), unnest(['T', 'C', 'A', 'G']) z(c)),
calls AS (
  SELECT DISTINCT contig, pos, ref, upper(unnest(alt)) AS alt FROM ({BEST_VARIANTS_SQL})),
cds AS (
  SELECT *, regexp_extract(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, '(?:^|;)\s*transcript_id\s+"([^"]*)"', 1) AS transcript_id
  FROM gene_models WHERE feature_type = 'CDS'),
frames AS (
  SELECT contig, strand, gene_id, transcript_id,
         first(coalesce(frame, 0) ORDER BY CASE strand WHEN '-' THEN -"end" ELSE start END, line_no) AS frame
  FROM cds GROUP BY ALL),
places AS (
  SELECT DISTINCT contig, strand, gene_id, transcript_id, unnest(range(start, "end" + 1)) AS at FROM cds),
bases AS (
  SELECT p.*, f.frame, translate(upper(g.seq[p.at - g.start + 1]), CASE p.strand WHEN '-' THEN 'ACGT' ELSE '' END, CASE p.strand WHEN '-' THEN 'TGCA' ELSE '' END) AS base,
         row_number() OVER (PARTITION BY p.contig, p.strand, p.gene_id, p.transcript_id ORDER BY CASE p.strand WHEN '-' THEN -p.at ELSE p.at END) - 1 - f.frame AS n
  FROM places p JOIN frames f USING (contig, strand, gene_id, transcript_id)
  JOIN (SELECT DISTINCT contig, start, seq FROM genome) g ON g.contig = p.contig AND p.at BETWEEN g.start AND g.start + length(g.seq) - 1),
codons AS (
  SELECT contig, strand, gene_id, transcript_id, n // 3 AS codon_no, string_agg(base, '' ORDER BY n) AS codon
  FROM bases WHERE n >= 0 GROUP BY ALL),
met AS (
  SELECT DISTINCT v.*, b.gene_id, b.transcript_id, b.strand,
         CASE WHEN length(v.ref) = 1 THEN b.n END AS n
  FROM calls v JOIN bases b ON b.contig = v.contig AND b.at BETWEEN v.pos AND v.pos + length(v.ref) - 1),
changed AS (
  SELECT m.*, c.codon,
         c.codon[1 : m.n % 3] || CASE m.strand WHEN '-' THEN translate(m.alt, 'ACGT', 'TGCA') ELSE m.alt END || c.codon[m.n % 3 + 2 : 3] AS new_codon,
         length(m.ref) = 1 AND length(m.alt) = 1 AS single,
         regexp_full_match(upper(m.ref), '[ACGT]+') AND regexp_full_match(m.alt, '[ACGT]+') AS clean
  FROM met m LEFT JOIN codons c ON c.contig = m.contig AND c.strand = m.strand AND c.gene_id = m.gene_id
   AND c.transcript_id = m.transcript_id AND m.n >= 0 AND c.codon_no = m.n // 3),
judged AS (
  SELECT x.*, CASE WHEN single AND clean THEN r.aa END AS ref_aa, CASE WHEN single AND clean AND r.aa IS NOT NULL THEN a.aa END AS alt_aa
  FROM changed x LEFT JOIN code r ON r.codon = x.codon LEFT JOIN code a ON a.codon = x.new_codon)
SELECT contig, pos, ref, alt, gene_id, transcript_id, strand, ref_aa, alt_aa,
       CASE WHEN NOT clean OR (single AND ref_aa IS NULL) THEN 'unknown'
            WHEN NOT single THEN CASE WHEN (length(alt) - length(ref)) % 3 <> 0 THEN 'frameshift' ELSE 'inframe' END
            WHEN ref_aa = alt_aa THEN 'synonymous' WHEN alt_aa = '*' THEN 'stop_gained'
            WHEN ref_aa = '*' THEN 'stop_lost' ELSE 'missense' END AS effect
FROM judged
"""


def coding_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What the best call per locus does to the proteins of the transcripts that
    it touches."""
    calls = variants.best_variants(load(spark, folder, "variant_calls")).select("contig", "pos", "ref", "alt")
    return coding.coding_effects(calls, load_coding_lines(load(spark, folder, "gene_models")), load(spark, folder, "genome"))


def parse_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count-file lines parsed into (shard, line, feature, count)."""
    return _parse_count_lines(load(spark, folder, "count_lines"))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts merged by maximum with a floor of zero."""
    return counts.merge_counts(_parse_count_lines(load(spark, folder, "count_lines")))


def combine_count_shards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge per-shard count files into one tab-separated table; skipped
    lines are kept aside as a debug record."""
    raw = load(spark, folder, "count_lines")
    merged = counts.merge_counts(_parse_count_lines(raw))
    out = output or fresh_output(spark, "combined-counts")
    write_table(merged, f"{out}/counts", "csv")
    write_table(skipped_count_lines(raw), f"{out}/skipped", "parquet")
    return merged


def merge_junctions(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """Junction rows of all shards, optionally one per coordinates."""
    return counts.merge_junctions(load(spark, folder, "splice_junctions"), distinct)


SPLICE_OVERHANG_SQL = """
SELECT max(length(seq))::INTEGER AS longest, coalesce(max(length(seq)) - 1, 100)::INTEGER AS overhang
FROM reads WHERE header LIKE '@%' AND plus LIKE '+%' AND length(seq) > 0 AND length(seq) = length(qual)
"""


def splice_overhang(spark: SparkSession, folder: str) -> DataFrame:
    """Longest read length minus one (100 without reads)."""
    return counts.splice_overhang(ingest_fastq(load(spark, folder, "reads")))


COMBINE_JUNCTION_SHARDS_SQL = r"""
WITH o AS (
  SELECT coalesce(max(length(seq)) - 1, 100)::INTEGER AS overhang
  FROM reads WHERE header LIKE '@%' AND plus LIKE '+%' AND length(seq) > 0 AND length(seq) = length(qual)
)
SELECT j.shard, j.contig, c.contig_idx, j.start, j."end", j.strand, j.motif, j.annotated,
       j.unique_reads, j.multi_reads, j.max_overhang, o.overhang
FROM splice_junctions j LEFT JOIN contigs c ON j.contig = c.contig, o
"""


def combine_junction_shards(spark: SparkSession, folder: str, distinct: bool = False, output: str | None = None) -> DataFrame:
    """Concatenate junction shards, resolve contigs and attach the splice
    overhang for rebuilding the genome; writes both as tables."""
    contigs = load(spark, folder, "contigs")
    j = load_junctions(load(spark, folder, "splice_junctions"), contigs)
    if distinct:
        merged = counts.merge_junctions(j, True)
        firsts = j.groupBy("contig", "start", "end").agg(F.min("shard").alias("shard"))
        j = merged.join(firsts, ["contig", "start", "end"]).join(
            contigs.select("contig", "contig_idx"), "contig", "left"
        )
    over = counts.splice_overhang(ingest_fastq(load(spark, folder, "reads"))).first()["overhang"]
    out_df = j.withColumn("overhang", F.lit(int(over)).cast("int")).select(
        "shard", "contig", "contig_idx", "start", "end", "strand", "motif", "annotated",
        "unique_reads", "multi_reads", "max_overhang", "overhang",
    )
    out = output or fresh_output(spark, "combined-junctions")
    write_table(out_df, f"{out}/junctions", "parquet")
    write_table(spark.createDataFrame([(int(over),)], "overhang int"), f"{out}/overhang", "csv")
    return out_df
