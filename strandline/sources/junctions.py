"""First-pass splice-junction tables (``SJ.out.tab`` rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandline.sources.dictionary import attach_index

JUNCTION_COLUMNS = [
    "shard", "contig", "contig_idx", "start", "end", "strand", "motif",
    "annotated", "unique_reads", "multi_reads", "max_overhang",
]


def load_junctions(junctions: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every junction row with ``contig_idx`` resolved by exact name (null for
    contigs missing from the dictionary); the row count is unchanged."""
    return attach_index(junctions, contigs, "contig", "contig_idx").select(*JUNCTION_COLUMNS)
