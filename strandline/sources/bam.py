"""BAM files, large ones read in several tasks.

Every compressed block holds the same four bytes before its size, so Spark's text
reader can part a file there: from any storage, and split like any text. A task
then has whole blocks, but its first record may have begun in the split before.

So each file is scanned twice. The first scan keeps of each split only the bytes
before its first sure record start and those after its last whole record. They are
put together along the file, and must form whole records exactly; else the file is
damaged and the job fails. The second scan decodes what lies between.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.common import cut_lineage, small
from strandline.functions.bam import BLOCK_MARK, BLOCK_START, RAW_COLUMNS, TAG, decode_header, decode_records, find_record, unpack_block
from strandline.sources.text_lines import read_split_text, split_runs

_RAW = f"name string, flag int, ref_id int, pos long, mapq int, cigar string, mate_ref_id int, mate_pos long, tlen long, seq string, qual string, read_group string, tags array<{TAG}>"
_EDGES = {"file": pa.string(), "block": pa.int64(), "lost": pa.list_(pa.binary()), "head": pa.binary(), "tail": pa.binary(), "open": pa.list_(pa.binary())}
# Bytes that are decoded at once, and from which a first record is looked for.
_AT_ONCE = 4 << 20
_SEARCHED = 1 << 18
_MOST_BLOCK = 1 << 16


class BamFiles(NamedTuple):
    """``records`` have their file; ``headers`` have file, text and contigs (name
    and length, in order)."""

    records: DataFrame
    headers: DataFrame


def _whole_records(data: bytes | bytearray) -> tuple[list[int], int]:
    """Starts of the whole records from the first byte on, and where they end."""
    starts, at = [], 0
    while at + 4 <= len(data):
        size = struct.unpack_from("<i", data, at)[0]
        if size < 33:
            raise ValueError("damaged BAM file: a record is too short")
        if at + 4 + size > len(data):
            break
        starts.append(at)
        at += 4 + size
    return starts, at


class _Split:
    """The stream of one split, as far as it isn't taken yet."""

    def __init__(self, place: tuple[str, int]):
        self.place, self.data, self.enough = place, bytearray(), _SEARCHED
        self.lost, self.open, self.head = [], [], None
        self.sound = place[1] == 0

    def add(self, piece: bytes) -> None:
        """The marker may also occur by chance inside a block, so a piece that is
        no whole block is joined with the next. The first pieces of a split may be
        the end of a block that began in the split before."""
        if self.place[1] == 0 and piece[:4] == BLOCK_START[:4] and not self.data and len(piece) == len(BLOCK_START):
            return
        self.open.append(piece)
        for first in range(1 if self.sound else len(self.open)):
            data = unpack_block(BLOCK_MARK.join(self.open[first:]))
            if data is not None:
                break
        else:
            if sum(map(len, self.open)) > 2 * _MOST_BLOCK:
                raise ValueError(f"damaged BAM file, or one without block sizes: {self.place[0]}")
            return
        self.lost += self.open[:first]
        self.open, self.sound = [], True
        self.data += data
        if self.head is None and len(self.data) >= self.enough:
            self.enough *= 4
            self.enter()

    def enter(self) -> None:
        if self.place[1]:
            start = find_record(bytes(self.data))
        else:
            header = decode_header(bytes(self.data))
            start = header and header[0]
        if start is not None:
            self.head = bytes(self.data[:start])
            del self.data[:start]

    def take(self) -> tuple[bytes, list[int]]:
        """The whole records so far."""
        starts, end = _whole_records(self.data)
        taken = bytes(self.data[:end])
        del self.data[:end]
        return taken, starts

    def edges(self) -> dict:
        entered = self.head is not None
        head, tail = (self.head, bytes(self.data)) if entered else (bytes(self.data), None)
        lost, open_ = (self.lost, self.open) if self.sound else (self.open, [])
        return {"file": self.place[0], "block": self.place[1], "lost": lost, "head": head, "tail": tail, "open": open_}


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Split, bool]]:
    """Each split whenever it holds enough to decode, and at its end."""
    split = None
    for place, new, rows in split_runs(batches):
        if new:
            if split:
                if split.head is None:
                    split.enter()
                yield split, True
            split = _Split(place)
        for piece in rows.column("line"):
            split.add(piece.as_py())
            if split.head is not None and len(split.data) >= _AT_ONCE:
                yield split, False
    if split:
        if split.head is None:
            split.enter()
        yield split, True


def _inner_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, _ in _streams(batches):
        if split.head is not None:
            found = decode_records(*split.take())
            yield pa.RecordBatch.from_arrays([pa.array([split.place[0]] * found.num_rows, pa.string()), *found.columns], ["file", *RAW_COLUMNS])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, ended in _streams(batches):
        if split.head is not None:
            split.take()
        if ended:
            yield pa.RecordBatch.from_pylist([split.edges()], pa.schema(_EDGES.items()))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, bool]]:
    """What lies between the splits' own records, in the order of the files: the
    file, the bytes, and whether they are its first."""
    file, data, first, rest = None, b"", True, []

    def checked() -> tuple[str, bytes, bool]:
        if rest:
            raise ValueError(f"damaged BAM file: {file} ends inside a block")
        return file, data, first

    for rows in batches:
        for row in rows.to_pylist():
            if row["file"] != file:
                if file is not None:
                    yield checked()
                file, data, first, rest = row["file"], b"", True, []
            for piece in row["lost"]:
                rest.append(piece)
                block = unpack_block(BLOCK_MARK.join(rest))
                if block is not None:
                    data, rest = data + block, []
            if rest and (row["head"] or row["tail"] or row["open"]):
                raise ValueError(f"damaged BAM file: {file}")
            data, rest = data + row["head"], rest + row["open"]
            if row["tail"] is not None:
                yield file, data, first
                data, first = row["tail"], False
    if file is not None:
        yield checked()


def _edge_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, data, first in _joined(batches):
        if first:
            header = decode_header(data)
            if header is None:
                raise ValueError(f"damaged BAM file: {file} ends inside its header")
            data = data[header[0] :]
        starts, end = _whole_records(data)
        if end != len(data):
            raise ValueError(f"damaged BAM file: {file} has a record that is cut short")
        found = decode_records(data, starts)
        yield pa.RecordBatch.from_arrays([pa.array([file] * len(starts), pa.string()), *found.columns], ["file", *RAW_COLUMNS])


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("text", pa.string()), ("contigs", pa.list_(pa.struct([("contig", pa.string()), ("length", pa.int64())])))])
    for file, data, first in _joined(batches):
        if first and (header := decode_header(data)):
            yield pa.RecordBatch.from_pylist([{"file": file, "text": header[1], "contigs": header[2]}], schema)


def read_bam(spark: SparkSession, path: str) -> BamFiles:
    """Records and headers of all BAM files that ``path`` (a file, folder or glob)
    names.

    Records have ``file, name, flag, contig, pos, mapq, cigar, mate_contig,
    mate_pos, tlen, seq, qual, read_group, tags``. Missing values are null,
    ``read_group`` is the RG tag, and integers of any width are tags of type i.
    The files must not change while they are read."""
    pieces = read_split_text(spark, path, BLOCK_MARK.decode()).withColumn("line", F.col("line").cast("binary"))
    edges = cut_lineage(pieces.mapInArrow(_edges, "file string, block long, lost array<binary>, head binary, tail binary, open array<binary>"))
    edges = edges.repartition("file").sortWithinPartitions("file", "block")
    headers = cut_lineage(edges.mapInArrow(_headers, "file string, text string, contigs array<struct<contig:string,length:long>>"))
    raw = pieces.mapInArrow(_inner_records, f"file string, {_RAW}").union(edges.mapInArrow(_edge_records, f"file string, {_RAW}"))
    names = headers.select("file", F.posexplode("contigs").alias("ref_id", "c")).select("file", "ref_id", F.col("c.contig").alias("contig"))
    names = small(names)
    records = raw.join(names, ["file", "ref_id"], "left").join(names.withColumnsRenamed({"ref_id": "mate_ref_id", "contig": "mate_contig"}), ["file", "mate_ref_id"], "left")
    return BamFiles(records.select("file", "name", "flag", "contig", "pos", "mapq", "cigar", "mate_contig", "mate_pos", "tlen", "seq", "qual", "read_group", "tags"), headers)


def header_read_groups(headers: DataFrame) -> DataFrame:
    """The headers' read groups as ``id, header_line``, each once."""
    lines = headers.select(F.explode(F.split("text", "\n")).alias("header_line")).where("header_line like '@RG%'").distinct()
    return lines.select(F.regexp_extract("header_line", r"\t(?i:ID):([^\t]*)", 1).alias("id"), "header_line")
