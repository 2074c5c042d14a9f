"""Ordered text and plain-table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strandline.common import fresh_output, refuse_existing


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_no, line`` rows as text parts whose concatenation in
    part order is the file in ``line_no`` order (a range-partitioned sort, so
    no single task holds the whole file)."""
    refuse_existing(lines.sparkSession, path)
    lines.orderBy("line_no").select("line").write.text(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an ordinary table: Parquet, or tab-separated text with a header."""
    refuse_existing(df.sparkSession, path)
    if fmt == "parquet":
        df.write.parquet(path)
    elif fmt == "csv":
        df.write.option("sep", "\t").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown table format: {fmt}")


def write_beside(df: DataFrame, output: str | None, name: str) -> None:
    """Write a job's side table to ``<output>/<name>``; without an output, to a
    new folder below the session's checkpoint directory."""
    write_table(df, f"{output or fresh_output(df.sparkSession, 'side-tables')}/{name}")
