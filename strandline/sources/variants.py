"""VCF records: known sites and call shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.read_groups import MAX_INT
from strandline.functions.intervals import locus_key
from strandline.sources.dictionary import attach_index


def info_map(info) -> F.Column:
    """``;``-separated INFO text as a map; a key without ``=`` maps to the
    empty string and the first value of a repeated key wins."""
    entries = F.filter(F.split(F.col(info) if isinstance(info, str) else info, ";"), lambda e: e != "")
    kv = F.transform(
        entries,
        lambda e: F.struct(
            F.substring_index(e, "=", 1).alias("key"),
            F.when(F.instr(e, "=") > 0, F.substring(e, F.instr(e, "=") + 1, MAX_INT)).otherwise(F.lit("")).alias("value"),
        ),
    )
    # keep the first occurrence of each key before building the map
    firsts = F.filter(
        F.transform(kv, lambda x, i: F.struct(x["key"].alias("key"), x["value"].alias("value"), i.alias("i"))),
        lambda x: F.array_position(F.transform(kv, lambda y: y["key"]), x["key"]) == x["i"] + 1,
    )
    return F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["key"], x["value"])))


def load_known_sites(known_sites: DataFrame, contigs: DataFrame) -> DataFrame:
    """Every known-site line with its dictionary index (null when unknown),
    end position, parsed INFO map and sortable locus key."""
    ks = attach_index(known_sites, contigs, "contig", "contig_idx")
    return ks.select(
        "line_no",
        "contig",
        "contig_idx",
        "pos",
        (F.col("pos") + F.length("ref") - 1).alias("end"),
        "id",
        "ref",
        "alt",
        "qual",
        "filter",
        info_map("info").alias("info_map"),
        locus_key("contig_idx", "pos").alias("locus"),
    )


def read_vcf_lines(lines: DataFrame) -> DataFrame:
    """Raw VCF text rows (``file, line_no, line``) into typed records; header
    lines are skipped, QUAL ``.`` becomes null and ALT is split on commas."""
    f = F.split("line", "\t")
    body = lines.filter(~F.col("line").startswith("#") & (F.size(f) >= 8))
    return body.select(
        "file",
        "line_no",
        F.get(f, 0).alias("contig"),
        F.get(f, 1).try_cast("long").alias("pos"),
        F.when(F.get(f, 2) != ".", F.get(f, 2)).alias("id"),
        F.get(f, 3).alias("ref"),
        F.split(F.get(f, 4), ",").alias("alt"),
        F.when(F.get(f, 5) != ".", F.get(f, 5).try_cast("double")).alias("qual"),
        F.when(F.get(f, 6) != ".", F.get(f, 6)).alias("filter"),
        F.get(f, 7).alias("info"),
        F.get(f, 8).alias("format"),
        F.slice(f, 10, F.size(f)).alias("samples"),
    )


def with_locus_table(variants: DataFrame, contigs: DataFrame) -> DataFrame:
    """Variant rows with ``contig_idx`` and ``locus`` attached."""
    v = attach_index(variants, contigs, "contig", "contig_idx")
    return v.withColumn("locus", locus_key("contig_idx", "pos"))
