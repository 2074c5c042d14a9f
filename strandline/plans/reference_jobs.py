"""Jobs over the fixed reference tables: dictionary, targets, gene models,
known sites and region plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import load
from strandline.operators.regions import regions_from_targets as _regions_from_targets
from strandline.operators.regions import tile_genome as _tile_genome
from strandline.sinks.text import write_beside
from strandline.sources.dictionary import load_contig_dictionary as _load_dict
from strandline.sources.gene_models import load_gene_models as _load_gene_models
from strandline.sources.genome import chunk_genome as _chunk_genome
from strandline.sources.junctions import load_junctions as _load_junctions
from strandline.sources.read_groups import parse_read_groups as _parse_read_groups
from strandline.sources.targets import dropped_targets
from strandline.sources.targets import load_targets as _load_targets
from strandline.sources.variants import load_known_sites as _load_known_sites
from strandline.sources.variants import with_locus_table

LOAD_CONTIG_DICTIONARY_SQL = """
SELECT contig_idx, contig, length, SUM(length) OVER () AS total FROM contigs
"""


def load_contig_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The validated sequence dictionary with the genome total."""
    return _load_dict(load(spark, folder, "contigs"))


LOAD_TARGETS_SQL = """
SELECT t.line_no, t.contig, c.contig_idx, t.start + 1 AS start, t."end" AS "end", t.name
FROM targets t JOIN contigs c ON t.contig = c.contig
WHERE t."end" > t.start
"""


def load_targets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Capture targets as 1-based closed intervals on known contigs. Counts of
    dropped lines are written to ``<output>/dropped_targets``."""
    targets, contigs = load(spark, folder, "targets"), load(spark, folder, "contigs")
    write_beside(dropped_targets(targets, contigs), output, "dropped_targets")
    return _load_targets(targets, contigs)


LOAD_GENE_MODELS_SQL = r"""
SELECT g.line_no, g.contig, c.contig_idx, g.start, g."end", g.strand,
       regexp_extract(g.attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) AS gene_id
FROM gene_models g LEFT JOIN contigs c ON g.contig = c.contig
WHERE g.feature_type = 'exon' AND regexp_matches(g.attributes, '(?:^|;)\s*gene_id\s+"[^"]*"')
"""


def load_gene_models(spark: SparkSession, folder: str) -> DataFrame:
    """Exon lines with gene ids, for read counting."""
    return _load_gene_models(load(spark, folder, "gene_models"), load(spark, folder, "contigs"))


def load_known_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Every known-site line with index, end and parsed INFO."""
    return _load_known_sites(load(spark, folder, "known_sites"), load(spark, folder, "contigs")).drop("locus")


LOAD_JUNCTIONS_SQL = """
SELECT j.shard, j.contig, c.contig_idx, j.start, j."end", j.strand, j.motif, j.annotated,
       j.unique_reads, j.multi_reads, j.max_overhang
FROM splice_junctions j LEFT JOIN contigs c ON j.contig = c.contig
"""


def load_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """First-pass junction rows with resolved contig indexes."""
    return _load_junctions(load(spark, folder, "splice_junctions"), load(spark, folder, "contigs"))


def _rg_field(key: str) -> str:
    pattern = "\\t(?i:" + key + "):([^\\t]*)"
    return f"CASE WHEN regexp_matches(header_line, '{pattern}') THEN regexp_extract(header_line, '{pattern}', 1) END"


PARSE_READ_GROUPS_SQL = f"""
WITH p AS (
  SELECT {_rg_field("ID")} AS id, {_rg_field("LB")} AS library, {_rg_field("PL")} AS platform,
         {_rg_field("PU")} AS unit, {_rg_field("SM")} AS sample
  FROM read_groups
)
SELECT *, concat_ws(' ', 'ID:' || id, 'LB:' || library, 'PL:' || platform, 'PU:' || unit, 'SM:' || sample) AS text FROM p
"""


def parse_read_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Read-group header lines parsed into their five fields."""
    return _parse_read_groups(load(spark, folder, "read_groups"))


def tile_genome(spark: SparkSession, folder: str, target: int = 25) -> DataFrame:
    """The automatic region plan for ``target`` regions."""
    return _tile_genome(load(spark, folder, "contigs"), target)


REGIONS_FROM_TARGETS_SQL = """
WITH t AS (
  SELECT t.line_no, t.contig, c.contig_idx, c.length, t."end" + 1 AS e FROM targets t JOIN contigs c ON t.contig = c.contig
)
SELECT (row_number() OVER (ORDER BY contig_idx, e, line_no) - 1)::INTEGER AS region_id, contig,
       coalesce(lag(e) OVER w - 100000, 0) AS start,
       CASE WHEN lead(e) OVER w IS NULL THEN length ELSE e END AS "end"
FROM t WINDOW w AS (PARTITION BY contig_idx ORDER BY e, line_no)
"""


def regions_from_targets(spark: SparkSession, folder: str, overlap: int = 100_000) -> DataFrame:
    """One overlapping region per target line."""
    return _regions_from_targets(load(spark, folder, "targets"), load(spark, folder, "contigs"), overlap)


CHUNK_GENOME_SQL = """
WITH g AS (
  SELECT g.contig, c.contig_idx, c.length, upper(string_agg(g.seq, '' ORDER BY g.start)) AS s
  FROM (SELECT DISTINCT contig, start, seq FROM genome) g JOIN contigs c ON g.contig = c.contig
  GROUP BY g.contig, c.contig_idx, c.length
),
j AS (SELECT *, unnest(range(CAST(ceil(length / 100000) AS BIGINT))) AS j FROM g)
SELECT contig, contig_idx, 1 + j * 100000 AS start,
       substr(s, CAST(1 + j * 100000 AS INTEGER), CAST(least(101000, length - j * 100000) AS INTEGER)) AS seq
FROM j
"""

LOAD_KNOWN_SITES_SQL = r"""
WITH k AS (
  SELECT k.*, c.contig_idx,
         list_filter(string_split(k.info, ';'), lambda e: e <> '') AS entries
  FROM known_sites k LEFT JOIN contigs c ON k.contig = c.contig
),
kv AS (
  SELECT *, list_transform(entries, lambda e: split_part(e, '=', 1)) AS keys FROM k
)
SELECT line_no, contig, contig_idx, pos, pos + length(ref) - 1 AS "end", id, ref, alt, qual, filter,
       map_from_entries(list_transform(
         list_filter(generate_series(1, len(entries)), lambda i: list_position(keys, keys[i]) = i),
         lambda i: {'key': keys[i],
                    'value': CASE WHEN strpos(entries[i], '=') > 0 THEN substr(entries[i], strpos(entries[i], '=') + 1) ELSE '' END}
       )) AS info_map
FROM kv
"""


def chunk_genome(spark: SparkSession, folder: str, chunk_size: int = 100_000, overlap: int = 1000) -> DataFrame:
    """The genome re-cut into overlapping, upper-cased chunks."""
    return _chunk_genome(load(spark, folder, "genome"), load(spark, folder, "contigs"), chunk_size, overlap)


LOCUS_KEYS_SQL = """
SELECT v.shard, v.contig, v.pos, c.contig_idx::BIGINT * 4294967296 + v.pos - 1 AS locus
FROM variant_calls v LEFT JOIN contigs c ON v.contig = c.contig
"""


def locus_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant call with its sortable 64-bit locus key."""
    return with_locus_table(load(spark, folder, "variant_calls"), load(spark, folder, "contigs")).select(
        "shard", "contig", "pos", F.col("locus")
    )
