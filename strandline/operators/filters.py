"""Record filters applied before routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.flags import UNMAPPED, has_flag
from strandline.sources.dictionary import attach_index

RECORD_COLUMNS = [
    "name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos",
    "tlen", "seq", "qual", "read_group",
]


def drop_unmapped(aln: DataFrame) -> DataFrame:
    """Records whose flag lacks bit 4; records with an unmapped mate stay."""
    return aln.filter(~has_flag("flag", UNMAPPED))


def rebind_contigs(aln: DataFrame, contigs: DataFrame) -> DataFrame:
    """Add ``contig_idx`` and ``mate_contig_idx``: dictionary indexes by exact
    name, null for null or unknown names. No record is dropped."""
    out = attach_index(aln, contigs, "contig", "contig_idx")
    return attach_index(out, contigs, "mate_contig", "mate_contig_idx")


def pair_filter_condition(keep_split: bool = True) -> F.Column:
    """Mapped, mate on the same contig (or any contig when split pairs are
    kept), and at least one of the two contigs known."""
    same = F.col("contig_idx").eqNullSafe(F.col("mate_contig_idx"))
    known = F.col("contig_idx").isNotNull() | F.col("mate_contig_idx").isNotNull()
    placed = same | F.lit(bool(keep_split))
    return ~has_flag("flag", UNMAPPED) & placed & known


def filter_pairs(aln: DataFrame, contigs: DataFrame, keep_split: bool = True) -> DataFrame:
    """Records kept for routing, with both dictionary indexes attached."""
    return rebind_contigs(aln, contigs).filter(pair_filter_condition(keep_split))
