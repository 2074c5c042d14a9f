"""SAM text: header lines and alignment lines.

Raw SAM arrives one row per line (``file, line_no, line``). Alignment lines
are split with native string functions and validated field by field; lines
that do not parse are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.sources.dictionary import attach_index

ALIGNMENT_COLUMNS = [
    "name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos",
    "tlen", "seq", "qual", "read_group", "tags",
]

_INT = r"^-?[0-9]+$"


def _is_header():
    return (F.length("line") == 0) | F.col("line").startswith("@")


def sam_header_lines(sam_lines: DataFrame) -> DataFrame:
    """Each file's @SQ and @RG header lines, kept with their file."""
    return sam_lines.filter(F.col("line").startswith("@SQ") | F.col("line").startswith("@RG")).select(
        "file", "line_no", "line"
    )


def _fields(sam_lines: DataFrame) -> DataFrame:
    f = F.split("line", "\t")
    body = sam_lines.filter(~_is_header()).withColumn("_f", f)

    def g(i):
        return F.get(F.col("_f"), i)

    def bad_int(i):
        return ~F.coalesce(g(i).rlike(_INT), F.lit(False))

    seq, qual = g(9), g(10)
    reason = (
        F.when(F.size("_f") < 11, F.lit("too_few_fields"))
        .when(bad_int(1) | g(1).try_cast("int").isNull(), F.lit("bad_flag"))
        .when(bad_int(3) | g(3).try_cast("long").isNull(), F.lit("bad_position"))
        .when(bad_int(4) | g(4).try_cast("int").isNull(), F.lit("bad_mapq"))
        .when(bad_int(7) | g(7).try_cast("long").isNull(), F.lit("bad_mate_position"))
        .when(bad_int(8) | g(8).try_cast("long").isNull(), F.lit("bad_template_length"))
        .when((seq != "*") & (qual != "*") & (F.length(seq) != F.length(qual)), F.lit("length_mismatch"))
    )
    return body.withColumn("reason", reason)


def sam_quarantine(sam_lines: DataFrame) -> DataFrame:
    """Alignment lines that do not parse, with the reason."""
    return _fields(sam_lines).filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def ingest_sam_text(sam_lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """Typed alignment records from SAM text.

    Empty lines and lines starting with '@' are headers. A good line has at
    least 11 fields, integer FLAG, POS, MAPQ, PNEXT and TLEN, and SEQ and QUAL
    of equal length unless either is '*'. '*' becomes null; '=' as the mate
    contig means the line's own contig; a position of 0 becomes null.
    ``read_group`` is the first RG:Z value; ``tags`` lists every other
    optional field as (tag, type, value) in line order.
    """
    good = _fields(sam_lines).filter(F.col("reason").isNull())

    def g(i):
        return F.get(F.col("_f"), i)

    def star(c):
        return F.when(c != "*", c)

    contig = star(g(2))
    rnext = g(6)
    mate_contig = F.when(rnext == "=", contig).otherwise(star(rnext))
    opt = F.slice(F.col("_f"), 12, F.size("_f"))
    parsed = F.transform(
        opt,
        lambda t: F.struct(
            F.substring_index(t, ":", 1).alias("tag"),
            F.coalesce(F.get(F.split(t, ":", 3), 1), F.lit("")).alias("type"),
            F.when(F.size(F.split(t, ":", 3)) >= 3, F.get(F.split(t, ":", 3), 2)).otherwise(F.lit("")).alias("value"),
        ),
    )
    rg = F.get(F.filter(parsed, lambda t: (t["tag"] == "RG") & (t["type"] == "Z")), 0)["value"]
    tags = F.filter(parsed, lambda t: ~((t["tag"] == "RG") & (t["type"] == "Z")))
    pos = g(3).cast("long")
    pnext = g(7).cast("long")
    out = good.select(
        "file",
        "line_no",
        g(0).alias("name"),
        g(1).cast("int").alias("flag"),
        contig.alias("contig"),
        F.when(pos != 0, pos).alias("pos"),
        g(4).cast("int").alias("mapq"),
        star(g(5)).alias("cigar"),
        mate_contig.alias("mate_contig"),
        F.when(pnext != 0, pnext).alias("mate_pos"),
        g(8).cast("long").alias("tlen"),
        star(g(9)).alias("seq"),
        star(g(10)).alias("qual"),
        rg.alias("read_group"),
        tags.cast("array<struct<tag:string,type:string,value:string>>").alias("tags"),
    )
    return attach_index(out, contigs, "contig", "contig_idx").select(
        "file", "line_no", "name", "flag", "contig", "contig_idx", "pos", "mapq", "cigar",
        "mate_contig", "mate_pos", "tlen", "seq", "qual", "read_group", "tags",
    )
