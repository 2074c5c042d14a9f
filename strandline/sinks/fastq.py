"""FASTQ export with mate files kept in step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import refuse_existing
from strandline.operators.ranking import rank_within


def fastq_text() -> F.Column:
    return F.concat_ws("\n", F.concat(F.lit("@"), F.col("name")), F.col("seq"), F.lit("+"), F.col("qual"))


def mate_fastq(reads: DataFrame) -> DataFrame:
    """``output, rank, name, text`` for typed reads: output 1 and 2 hold the
    two mates of each pair, ranked by (file, fragment) so that the k-th
    record of one output is the mate of the k-th of the other; unpaired reads
    go to output 0."""
    frag = F.floor(F.col("ordinal") / 2)
    base = reads.select("file", "ordinal", "name", "mate", frag.alias("frag"), fastq_text().alias("text"))
    parts = []
    for mate in (1, 2):
        m = base.filter(F.col("mate") == mate)
        parts.append(rank_within(m, [], ["file", "frag"]).select(
            F.lit(mate).alias("output"), (F.col("rank") - 1).alias("rank"), "name", "text"
        ))
    single = base.filter(F.col("mate") == 0)
    parts.append(rank_within(single, [], ["file", "ordinal"]).select(
        F.lit(0).alias("output"), (F.col("rank") - 1).alias("rank"), "name", "text"
    ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_fastq(reads: DataFrame, path: str) -> DataFrame:
    """Write ``<path>/output=1``, ``output=2`` (equally ordered mate files)
    and ``output=0`` (unpaired reads) as FASTQ text; returns what was
    written."""
    refuse_existing(reads.sparkSession, path)
    recs = mate_fastq(reads)
    recs.repartitionByRange("output", "rank").sortWithinPartitions("output", "rank").select("output", "text").write.partitionBy(
        "output"
    ).text(path)
    return recs
