"""BAM files: what is written comes back, however blocks and splits are cut. All
records are made up."""

import gzip
import struct
import zlib

import numpy as np
import pytest

from strandline.functions import bam
from strandline.sinks.bam import write_bam
from strandline.sources.bam import header_read_groups, read_bam

SCHEMA = "part int, name string, flag int, contig string, pos long, mapq int, cigar string, mate_contig string, mate_pos long, tlen long, seq string, qual string, read_group string, tags array<struct<tag:string,type:string,value:string>>"
CONTIGS = [("chr1", 100000, 0), ("chr2", 50000, 1)]


def made_up_records(n=600):
    rng, rows = np.random.default_rng(5), []
    for i in range(n):
        size = int(rng.integers(1, 200)) if i % 40 else 6000
        seq = "".join(rng.choice(list("ACGTN"), size))
        qual = None if i % 9 == 0 else "".join(chr(33 + x) for x in rng.integers(0, 60, size))
        tags = [("NM", "i", str(int(rng.integers(-5, 70000)))), ("XA", "Z", "chr1,+5,10M,1;"), ("XF", "f", "1.5"), ("XB", "B", "C,66,67,2,0"), ("XC", "A", "!")][: i % 6]
        rows.append((i % 3, f"r{i // 2}", 99, ["chr1", "chr2", "other"][i % 3], int(rng.integers(1, 900)), 60, f"{size}M", "chr2", 7, -30, seq, qual, f"g{i % 2}" if i % 7 else None, tags))
    rows += [(0, "unplaced", 4, None, None, 0, None, None, None, 0, "ACG", "III", None, [])] * 2
    return rows + [(1, "bare", 256, "chr1", 5, 255, "3M", None, None, 0, None, None, "g1", None)]


def plain(rows):
    return sorted((tuple([(t[0], t[1], t[2]) for t in x] if isinstance(x, list) else x for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bam") / "out")
    unfit = [(0, "short", 0, "chr1", 1, 0, "3M", None, None, 0, "ACG", "II", None, []), (0, "", 0, None, None, 0, None, None, None, 0, None, None, None, [])]
    records = spark.createDataFrame(made_up_records() + unfit, SCHEMA).repartition(4)
    contigs = spark.createDataFrame(CONTIGS, "contig string, length long, contig_idx int")
    groups = spark.createDataFrame([("g0", "@RG\tID:g0\tSM:a"), ("g1", "@RG\tID:g1\tSM:ä")], "id string, header_line string")
    rejected = write_bam(records, contigs, groups, path, "part")
    assert sorted((r.name, r.reason) for r in rejected.collect()) == [("", "name"), ("short", "quality")]
    with pytest.raises(FileExistsError):
        write_bam(records, contigs, groups, path, "part")
    return path


def expected(part=None):
    return plain((*r[1:-1], r[-1] or []) for r in made_up_records() if part in (None, r[0]))


def test_each_file_is_whole_and_sorted(written):
    for part in range(3):
        raw = open(f"{written}/part={part}.bam", "rb").read()
        assert raw.endswith(bam.END_BLOCK)
        data = gzip.decompress(raw)
        size, text, contigs = bam.decode_header(data)
        assert [c["contig"] for c in contigs] == ["chr1", "chr2", "other"]
        assert text.startswith("@HD\tVN:1.6\tSO:coordinate\n@SQ\tSN:chr1\tLN:100000\n") and text.endswith("@RG\tID:g0\tSM:a\n@RG\tID:g1\tSM:ä\n")
        starts = []
        while size < len(data):
            starts.append(size)
            size += 4 + struct.unpack_from("<i", data, size)[0]
        rows = bam.decode_records(data, starts).to_pylist()
        places = [(9 if r["ref_id"] is None else r["ref_id"], r["pos"] or 0) for r in rows]
        assert places == sorted(places) and len(rows) == len(expected(part))


def recut(path, size, level):
    """The same file with other blocks; without compression, the marker of a
    block occurs inside blocks too."""
    data, out = gzip.decompress(open(path, "rb").read()), []
    for i in range(0, len(data), size):
        part = data[i : i + size]
        deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
        body = deflate.compress(part) + deflate.flush()
        out.append(bam.BLOCK_START + bam.BLOCK_MARK + struct.pack("<H", len(body) + 25) + body + struct.pack("<II", zlib.crc32(part), len(part)))
    return b"".join(out) + bam.END_BLOCK


@pytest.mark.parametrize("split, block, level", [(None, None, 6), (9000, None, 6), (100000, 500, 6), (900, 300, 0), (40000, 3000, 0)])
def test_cuts_change_nothing(spark, written, tmp_path, split, block, level):
    for part in range(3):
        name = f"part={part}.bam"
        raw = recut(f"{written}/{name}", block, level) if block else open(f"{written}/{name}", "rb").read()
        (tmp_path / name).write_bytes(raw)
    sizes = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "1"} if split else {}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        found = read_bam(spark, f"{tmp_path}/*.bam")
        rows = found.records.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plain(r[1:] for r in rows) == expected()
    assert [[c.contig for c in r.contigs] for r in found.headers.collect()] == [["chr1", "chr2", "other"]] * 3
    assert sorted(r.id for r in header_read_groups(found.headers).collect()) == ["g0", "g1"]


def test_a_file_cut_short_is_an_error(spark, written, tmp_path):
    raw = open(f"{written}/part=1.bam", "rb").read()
    (tmp_path / "a.bam").write_bytes(raw[: len(raw) // 2])
    with pytest.raises(Exception, match="damaged BAM file"):
        read_bam(spark, str(tmp_path)).records.collect()
