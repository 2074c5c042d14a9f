"""Interval text formats and locus keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_interval(contig, start, end, style: str = "bed") -> Column:
    """Text for a 1-based closed interval: BED (``contig<TAB>start-1<TAB>end``)
    or a region list entry (``contig:start-end``)."""
    if style == "bed":
        return F.concat_ws("\t", _col(contig), (_col(start) - 1).cast("string"), _col(end).cast("string"))
    if style == "list":
        return F.concat(_col(contig), F.lit(":"), _col(start).cast("string"), F.lit("-"), _col(end).cast("string"))
    raise ValueError(f"unknown interval style: {style}")


def locus_key(contig_idx, pos) -> Column:
    """Sortable 64-bit key ``contig_idx * 2^32 + pos - 1``; ordering by it
    equals ordering by (contig_idx, pos)."""
    return F.shiftleft(_col(contig_idx).cast("long"), 32) + _col(pos) - 1
