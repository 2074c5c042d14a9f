"""Per-shard gene-count text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A count field is a plain signed decimal integer: optional '-', digits only.
_INT_RE = r"^-?[0-9]+\z"


def parse_count_lines(count_lines: DataFrame) -> DataFrame:
    """``shard, line_no, feature_id, count`` for lines whose last tab field is
    a plain 32-bit signed integer; one trailing carriage return is removed
    first. Header, comment and summary lines pass the same test."""
    line = F.regexp_replace("line", r"\r\z", "")
    fields = F.split(line, "\t")
    last = F.element_at(fields, -1)
    value = F.when(last.rlike(_INT_RE), last.try_cast("int"))
    return (
        count_lines.select(
            "shard",
            "line_no",
            F.get(fields, 0).alias("feature_id"),
            value.cast("long").alias("count"),
        )
        .filter(F.col("count").isNotNull())
    )


def skipped_count_lines(count_lines: DataFrame) -> DataFrame:
    """The lines :func:`parse_count_lines` skips, for a debug record."""
    line = F.regexp_replace("line", r"\r\z", "")
    last = F.element_at(F.split(line, "\t"), -1)
    ok = last.rlike(_INT_RE) & last.try_cast("int").isNotNull()
    return count_lines.filter(~ok).select("shard", "line_no", "line")
