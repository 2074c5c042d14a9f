"""The sequence dictionary: ordered (index, name, length) rows.

The dictionary order defines the sort order of every coordinate-sorted output.
It is small (one row per contig) and is broadcast to the jobs that resolve
contig names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import small


def load_contig_dictionary(contigs: DataFrame) -> DataFrame:
    """Validate and return ``contig_idx, contig, length, total``.

    Raises ``ValueError`` when a name or an index occurs twice or a length is
    not positive. ``total`` is the genome size, repeated on every row.
    """
    d = contigs.select(
        F.col("contig_idx").cast("int").alias("contig_idx"),
        F.col("contig").cast("string").alias("contig"),
        F.col("length").cast("long").alias("length"),
    )
    check = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("contig").alias("names"),
        F.count_distinct("contig_idx").alias("ids"),
        F.count_if(F.col("contig").isNull() | F.col("contig_idx").isNull()).alias("nulls"),
        F.count_if(~(F.col("length") > 0) | F.col("length").isNull()).alias("bad_len"),
    ).first()
    if check["nulls"]:
        raise ValueError("sequence dictionary has a null name or index")
    if check["names"] != check["n"]:
        raise ValueError("sequence dictionary repeats a contig name")
    if check["ids"] != check["n"]:
        raise ValueError("sequence dictionary repeats a contig index")
    if check["bad_len"]:
        raise ValueError("sequence dictionary has a length that is not positive")
    return d.withColumn("total", F.sum("length").over(Window.partitionBy())).select(
        "contig_idx", "contig", "length", "total"
    )


def dictionary(contigs: DataFrame) -> DataFrame:
    """``contig_idx, contig, length`` ready to broadcast (size-checked)."""
    return small(contigs.select(
        F.col("contig_idx").cast("int").alias("contig_idx"),
        F.col("contig").cast("string").alias("contig"),
        F.col("length").cast("long").alias("length"),
    ))


def attach_index(df: DataFrame, contigs: DataFrame, name_col: str, idx_col: str) -> DataFrame:
    """Add ``idx_col``: the dictionary index of ``name_col`` by exact name,
    null when the name is null or unknown. No row is dropped."""
    d = dictionary(contigs).select(
        F.col("contig").alias(f"__{idx_col}_name"), F.col("contig_idx").alias(idx_col)
    )
    return df.join(d, df[name_col] == d[f"__{idx_col}_name"], "left").drop(f"__{idx_col}_name")


def read_dict_lines(lines: DataFrame) -> DataFrame:
    """Parse ``.dict`` text (one row per line, with ``line_no``) into the
    dictionary, reading fields by their ``SN:``/``LN:`` tags rather than by
    position; the last line needs no terminating newline."""
    sq = lines.filter(F.col("line").startswith("@SQ"))
    return sq.select(
        (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int").alias("contig_idx"),
        F.regexp_extract("line", r"(?:^|\t)SN:([^\t]+)", 1).alias("contig"),
        F.regexp_extract("line", r"(?:^|\t)LN:(\d+)", 1).cast("long").alias("length"),
    )
