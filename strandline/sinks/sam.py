"""SAM text export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import refuse_existing
from strandline.operators.ranking import rank_within
from strandline.sinks.text import write_lines
from strandline.sources.dictionary import attach_index, dictionary


def sam_header(contigs: DataFrame, read_groups: DataFrame | None) -> DataFrame:
    """``line_no, line`` from 1: ``@HD``, one ``@SQ`` per contig in dictionary order,
    then the read groups' ``@RG`` lines by id."""
    spark = contigs.sparkSession
    order = ["kind", "contig_idx", "id", "line"]
    out = spark.createDataFrame([(0, 0, "", "@HD\tVN:1.6")], "kind int, contig_idx int, id string, line string")
    sq = F.concat(F.lit("@SQ\tSN:"), F.col("contig"), F.lit("\tLN:"), F.col("length").cast("string"))
    out = out.union(dictionary(contigs).select(F.lit(1), "contig_idx", F.lit(""), sq))
    if read_groups is not None:
        out = out.union(read_groups.select(F.lit(2), F.lit(0), "id", "header_line"))
    return rank_within(out, [], order, "line_no").select("line_no", "line")


def sam_line() -> F.Column:
    """The SAM text of one record: 11 fields (null text as '*', null
    positions as 0, '=' for a mate on the same contig), then ``RG:Z`` and the
    other tags."""
    def star(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("*"))

    def zero(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("0"))

    rnext = F.when(F.col("mate_contig").isNull(), F.lit("*")).when(
        F.col("mate_contig") == F.col("contig"), F.lit("=")
    ).otherwise(F.col("mate_contig"))
    tags = F.transform(
        F.coalesce(F.col("tags"), F.array().cast("array<struct<tag:string,type:string,value:string>>")),
        lambda t: F.concat_ws(":", t["tag"], t["type"], t["value"]),
    )
    rg = F.when(F.col("read_group").isNotNull(), F.array(F.concat(F.lit("RG:Z:"), F.col("read_group")))).otherwise(
        F.array().cast("array<string>")
    )
    fields = F.array(
        F.col("name"), F.col("flag").cast("string"), star("contig"), zero("pos"), F.col("mapq").cast("string"),
        star("cigar"), rnext, zero("mate_pos"), F.col("tlen").cast("string"), star("seq"), star("qual"),
    )
    return F.array_join(F.concat(fields, rg, tags), "\t")


def sam_lines(aln: DataFrame, contigs: DataFrame, read_groups: DataFrame | None) -> DataFrame:
    """The whole SAM text as ``line_no, line`` (from 1): header lines first,
    then one line per record (repeats kept) in (contig_idx, pos, name, flag) order."""
    header = sam_header(contigs, read_groups)
    n_header = header.count()
    recs = attach_index(aln, contigs, "contig", "_sam_idx").withColumn("line", sam_line())
    ranked = rank_within(
        recs.select("_sam_idx", "pos", "name", "flag", "line"),
        [],
        [F.col("_sam_idx").asc_nulls_last(), F.col("pos").asc_nulls_last(), "name", "flag", "line"],
    )
    body = ranked.select((F.col("rank") + n_header).alias("line_no"), "line")
    return header.unionByName(body)


def write_sam(aln: DataFrame, contigs: DataFrame, read_groups: DataFrame | None, path: str) -> DataFrame:
    """Write one SAM file as text parts: their lines, in the order of the parts' names,
    are the header and then the sorted records. Returns the lines as a table."""
    refuse_existing(aln.sparkSession, path)
    lines = sam_lines(aln, contigs, read_groups)
    write_lines(lines, path)
    return lines
