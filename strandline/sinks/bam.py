"""Sorted BAM files, one for each value of a column.

Records are sorted, encoded and compressed by many tasks, also those of one file.
What is left is to put the blocks in order, which one task for each file does. A
block ends with a zero byte, so Spark's text writer can write it: without that
byte, and with zero as the line separator. Its commit keeps failed and repeated
attempts out, and files get their names only when all are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import _fs_path, cut_lineage, list_dirs, refuse_existing, small
from strandline.functions.bam import BLOCK_BYTES, END_BLOCK, RAW_COLUMNS, encode_header, encode_record, pack_block
from strandline.functions.cigar import query_length

_MOST = (1 << 31) - 1


def unfit_for_bam() -> Column:
    """Why a record can't be held by BAM; null if it can."""
    cigar, seq, qual = F.col("cigar"), F.col("seq"), F.col("qual")
    number = F.expr("exists(tags, t -> t.type in ('c', 'C', 's', 'S', 'i', 'I') and coalesce(try_cast(t.value as bigint) not between -2147483648 and 4294967295, true))")
    tags = F.expr("exists(tags, t -> coalesce(length(t.tag) != 2 or t.type not rlike '^[AcCsSiIfZHB]$' or t.value is null or contains(t.value, '\\0') or t.tag = 'RG', true))")
    other = F.expr("exists(tags, t -> (t.type = 'A' and octet_length(t.value) != 1) or (t.type = 'f' and try_cast(t.value as float) is null) or (t.type = 'B' and t.value not rlike '^([cCsSiI](,-?[0-9]+)*|f(,[-+0-9.eE]+)*)$'))")
    far = F.greatest("pos", "mate_pos", F.abs("tlen")) > _MOST
    early = F.least("pos", "mate_pos") < 1
    return (
        F.when(~F.octet_length("name").between(1, 254) | F.contains("name", F.lit("\0")), "name")
        .when(~F.col("flag").between(0, 65535) | ~F.col("mapq").between(0, 255), "flag_or_quality")
        .when(far | early, "position")
        .when(cigar.isNotNull() & (~cigar.rlike(r"^([0-9]{1,8}[MIDNSHP=X])+\z") | (F.regexp_count(cigar, F.lit("[A-Z=]")) > 65535)), "cigar")
        .when(seq.isNotNull() & ~seq.rlike(r"^[=ACMGRSVTWYHKDBNacmgrsvtwyhkdbn]+\z"), "sequence")
        .when(qual.isNotNull() & (~qual.rlike(r"^[!-~]+\z") | seq.isNull() | (F.length("seq") != F.length("qual"))), "quality")
        .when(number | tags | other, "tags")
    )


def _pack(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, n, part, kind = None, bytearray(), 0, None, None

        def blocks(least: int) -> list[tuple]:
            nonlocal n
            out = []
            while len(held) > least:
                out.append((current, part, n, pack_block(bytes(held[:BLOCK_BYTES]))))
                del held[:BLOCK_BYTES]
                n += 1
            return out

        def batch(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (kind, pa.int32(), pa.int64(), pa.binary()))], [key, "_task", "_n", "_block"])

        for rows in batches:
            kind, out = rows.schema.field(key).type, []
            for value, part_, *record in zip(*(rows.column(c).to_pylist() for c in (key, "_task", *RAW_COLUMNS))):
                if value != current:
                    out += blocks(0)
                    current = value
                part = part_
                held += encode_record(*record)
                if len(held) >= BLOCK_BYTES:
                    out += blocks(BLOCK_BYTES - 1)
            yield batch(out)
        if held:
            yield batch(blocks(0))

    return run


def bam_header(contigs: DataFrame, read_groups: DataFrame) -> bytes:
    """The header in binary form. It goes into every file as a whole, so it passes
    through the driver once."""
    found = [(r.contig, r.length) for r in contigs.orderBy("ref_id").toLocalIterator()]
    lines = ["@HD\tVN:1.6\tSO:coordinate", *(f"@SQ\tSN:{name}\tLN:{length}" for name, length in found)]
    lines += [r[0] for r in read_groups.select("header_line").orderBy("id").toLocalIterator()]
    return encode_header("".join(f"{x}\n" for x in lines), found)


def bam_contigs(records: DataFrame, contigs: DataFrame) -> DataFrame:
    """``ref_id, contig, length``: the dictionary in order, then every other name
    in use, as long as its records need."""
    known = contigs.select("contig", "length", "contig_idx")
    used = records.select("contig", F.col("pos").alias("end")).union(records.select("mate_contig", "mate_pos")).where("contig is not null")
    others = used.groupBy("contig").agg(F.greatest(F.max("end"), F.lit(1)).cast("long").alias("length")).join(known.select("contig"), "contig", "left_anti")
    rows = known.union(others.select("contig", "length", F.lit(None).cast("int")))
    # One row for each contig, not for each record.
    number = F.row_number().over(Window.orderBy(F.col("contig_idx").asc_nulls_last(), "contig")) - 1
    return cut_lineage(rows.select(number.alias("ref_id"), "contig", "length"))


def write_bam(records: DataFrame, contigs: DataFrame, read_groups: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``<path>/<key>=<value>.bam`` for each value of ``key``, sorted by the
    header's contigs and by position, unplaced records last.

    ``contigs`` and ``read_groups`` are the dictionary and the ``@RG`` lines of the
    header. Fails before any work if ``path`` exists. Returns the records that BAM
    can't hold, with the reason; they are left out."""
    spark = records.sparkSession
    refuse_existing(spark, path)
    judged = records.withColumn("reason", unfit_for_bam())
    fit = judged.where("reason is null").drop("reason")
    names = bam_contigs(fit, contigs)
    header = bam_header(names, read_groups)
    ids = small(names.select("ref_id", "contig"))
    rows = fit.join(ids, "contig", "left").join(ids.withColumnsRenamed({"ref_id": "mate_ref_id", "contig": "mate_contig"}), "mate_contig", "left")
    # Name and flag part a place where very many records start.
    order = [F.col(key), F.col("ref_id").asc_nulls_last(), F.col("pos").asc_nulls_last(), F.col("name"), F.col("flag")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_task", F.spark_partition_id())
    kind = records.schema[key].dataType.simpleString()
    blocks = cut_lineage(rows.select(key, "_task", *RAW_COLUMNS).mapInArrow(_pack(key), f"{key} {kind}, _task int, _n long, _block binary"))
    files = blocks.select(key).distinct()
    first = F.array(*(F.lit(pack_block(header[i : i + BLOCK_BYTES])) for i in range(0, len(header), BLOCK_BYTES)))
    first = files.select(key, F.lit(-1), F.posexplode(first)).toDF(*blocks.columns)
    last = files.select(key, F.lit(_MOST), F.lit(0).cast("long"), F.lit(END_BLOCK)).toDF(*blocks.columns)
    whole = first.union(blocks).union(last).repartition(key).sortWithinPartitions(key, "_task", "_n")
    without_zero = F.substring("_block", 1, F.octet_length("_block") - 1).cast("string")
    staging = f"{path}/_unfinished"
    whole.select(key, without_zero.alias("value")).write.partitionBy(key).option("lineSep", "\0").text(staging)
    for folder in list_dirs(spark, staging):
        if "=" in folder:
            fs, at = _fs_path(spark, f"{staging}/{folder}")
            (part,) = [s.getPath() for s in fs.listStatus(at) if s.getPath().getName().startswith("part-")]
            fs.rename(part, _fs_path(spark, f"{path}/{folder}.bam")[1])
    fs, at = _fs_path(spark, staging)
    fs.delete(at, True)
    return judged.where("reason is not null")
