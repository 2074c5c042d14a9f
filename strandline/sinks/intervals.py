"""BED and region-list export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.intervals import format_interval
from strandline.sinks.text import write_lines


def interval_lines(intervals: DataFrame, style: str = "bed", order: str = "line_no") -> DataFrame:
    """``line_no, line``: BED (``contig<TAB>start-1<TAB>end``; the end is
    not reduced) or ``contig:start-end`` text of 1-based closed intervals."""
    return intervals.select(F.col(order).alias("line_no"), format_interval("contig", "start", "end", style).alias("line"))


def write_intervals(intervals: DataFrame, path: str, style: str = "bed") -> DataFrame:
    """Write interval text in ``line_no`` order and return the lines."""
    lines = interval_lines(intervals, style)
    write_lines(lines, path)
    return lines
