"""The binary form of alignment records, and the compressed blocks that hold it.

A BAM file is a run of gzip members of at most 64 kB, each of which tells its own
size. Their contents form one stream: a header with the dictionary, then records
of any length, which may lie across members.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

# What every block has between the first 12 bytes and its size.
BLOCK_MARK = b"BC\x02\x00"
BLOCK_START = bytes.fromhex("1f8b0804 00000000 00ff 0600")
END_BLOCK = BLOCK_START + BLOCK_MARK + bytes.fromhex("1b00 0300 00000000 00000000")
BLOCK_BYTES = 65280

_FIXED = struct.Struct("<iiBBHHHiiii")
_CIGAR = "MIDNSHP=X"
_BASES = b"=ACMGRSVTWYHKDBN"
_TO_HEX = bytes.maketrans(_BASES + _BASES.lower(), b"0123456789abcdef" * 2)
_FROM_HEX = bytes.maketrans(b"0123456789abcdef", _BASES)
_UP = bytes((i + 33) % 256 for i in range(256))
_DOWN = bytes((i - 33) % 256 for i in range(256))
_NUMBERS = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}

TAG = "struct<tag:string,type:string,value:string>"
RAW_COLUMNS = {
    "name": pa.string(), "flag": pa.int32(), "ref_id": pa.int32(), "pos": pa.int64(), "mapq": pa.int32(), "cigar": pa.string(),
    "mate_ref_id": pa.int32(), "mate_pos": pa.int64(), "tlen": pa.int64(), "seq": pa.string(), "qual": pa.string(), "read_group": pa.string(),
    "tags": pa.list_(pa.struct([("tag", pa.string()), ("type", pa.string()), ("value", pa.string())])),
}


def pack_block(data: bytes) -> bytes:
    """One compressed block of at most ``BLOCK_BYTES`` bytes of content."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    return BLOCK_START + BLOCK_MARK + struct.pack("<H", len(body) + 25) + body + struct.pack("<II", zlib.crc32(data), len(data))


def unpack_block(piece: bytes) -> bytes | None:
    """The content of a block from its size on, whatever follows it; None unless
    the block is whole and sound."""
    if len(piece) < 12:
        return None
    end = struct.unpack_from("<H", piece)[0] - 15
    if end < 10 or len(piece) < end or piece[end : end + 4] not in (b"", BLOCK_START[:4]):
        return None
    try:
        data = zlib.decompress(piece[2 : end - 8], -15)
    except zlib.error:
        return None
    return data if struct.unpack_from("<II", piece, end - 8) == (zlib.crc32(data), len(data)) else None


@lru_cache(1 << 14)
def _cigar_text(ops: bytes) -> str | None:
    return "".join(f"{x >> 4}{_CIGAR[x & 15]}" for x in struct.unpack(f"<{len(ops) // 4}I", ops)) or None


@lru_cache(1 << 14)
def _cigar_ops(text: str | None) -> tuple[bytes, int]:
    """The packed operations and the reference bases that they cover."""
    items = [(int(n), op) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", text or "")]
    return struct.pack(f"<{len(items)}I", *(n << 4 | _CIGAR.index(op) for n, op in items)), sum(n for n, op in items if op in "MDN=X")


def _read_tags(data: bytes, at: int, end: int) -> tuple[str | None, list[dict[str, str]]]:
    """The read group, and all other tags in their order."""
    group, tags = None, []
    while at < end:
        tag, kind = data[at : at + 2].decode(), chr(data[at + 2])
        at += 3
        if kind in "ZH":
            stop = data.index(b"\0", at)
            value, at = data[at:stop].decode("utf-8", "replace"), stop + 1
        elif kind == "A":
            value, at = chr(data[at]), at + 1
        elif kind == "B":
            item, n = chr(data[at]), struct.unpack_from("<i", data, at + 1)[0]
            form = f"<{n}{_NUMBERS[item]}"
            numbers = struct.unpack_from(form, data, at + 5)
            value, at = ",".join([item, *(_number(x) for x in numbers)]), at + 5 + struct.calcsize(form)
        else:
            form = f"<{_NUMBERS[kind]}"
            value, at = _number(struct.unpack_from(form, data, at)[0]), at + struct.calcsize(form)
            kind = "f" if kind == "f" else "i"
        if tag == "RG" and group is None:
            group = value
        else:
            tags.append({"tag": tag, "type": kind, "value": value})
    return group, tags


def _number(x: int | float) -> str:
    return str(np.float32(x)) if isinstance(x, float) else str(x)


def decode_records(data: bytes, starts: list[int]) -> pa.RecordBatch:
    """Records of a stretch of the stream. Contigs are numbers of the header's
    dictionary; missing values are null."""
    rows = []
    for p in starts:
        ref, pos, n_name, mapq, _, n_ops, flag, n, mate, mate_pos, tlen = _FIXED.unpack_from(data, p + 4)
        ops = p + 36 + n_name
        seq = ops + 4 * n_ops
        qual = seq + (n + 1) // 2
        group, tags = _read_tags(data, qual + n, p + 4 + struct.unpack_from("<i", data, p)[0])
        rows.append((
            data[p + 36 : ops - 1].decode("utf-8", "replace"), flag, None if ref < 0 else ref, None if pos < 0 else pos + 1, mapq, _cigar_text(data[ops:seq]),
            None if mate < 0 else mate, None if mate_pos < 0 else mate_pos + 1, tlen,
            data[seq:qual].hex().encode().translate(_FROM_HEX)[:n].decode() if n else None,
            data[qual : qual + n].translate(_UP).decode("latin-1") if n and data[qual] != 255 else None,
            group, tags,
        ))
    columns = zip(*rows) if rows else [[]] * len(RAW_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, RAW_COLUMNS.values())], list(RAW_COLUMNS))


def _bin(low: int, high: int) -> int:
    """The smallest index bin that holds the bases [low, high)."""
    for bits in (14, 17, 20, 23, 26):
        if low >> bits == (high - 1) >> bits:
            return ((1 << (29 - bits)) - 1) // 7 + (low >> bits)
    return 0


def _tag_bytes(tag: str, kind: str, value: str) -> bytes:
    if kind in "ZH":
        return f"{tag}{kind}{value}\0".encode()
    if kind == "A":
        return f"{tag}A{value}".encode()
    if kind == "f":
        return tag.encode() + b"f" + struct.pack("<f", float(value))
    if kind == "B":
        item, *numbers = value.split(",")
        return f"{tag}B{item}".encode() + struct.pack(f"<i{len(numbers)}{_NUMBERS[item]}", len(numbers), *map(float if item == "f" else int, numbers))
    number = int(value)
    return tag.encode() + (struct.pack("<ci", b"i", number) if number < 1 << 31 else struct.pack("<cI", b"I", number))


def encode_record(name, flag, ref, pos, mapq, cigar, mate, mate_pos, tlen, seq, qual, group, tags) -> bytes:
    """One record as ``decode_records`` takes it apart."""
    ops, covered = _cigar_ops(cigar)
    low = (pos or 0) - 1
    place = _bin(low, low + max(covered, 1)) if low >= 0 else 4680
    text = name.encode()
    bases = (seq or "").encode().translate(_TO_HEX)
    n = len(bases)
    marks = b"\xff" * n if qual is None else qual.encode("latin-1").translate(_DOWN)
    fixed = _FIXED.pack(-1 if ref is None else ref, low, len(text) + 1, mapq, place & 0xFFFF, len(ops) // 4, flag, n, -1 if mate is None else mate, (mate_pos or 0) - 1, tlen)
    more = [_tag_bytes("RG", "Z", group)] if group is not None else []
    more += [_tag_bytes(t["tag"], t["type"], t["value"]) for t in tags or []]
    body = b"".join([fixed, text, b"\0", ops, bytes.fromhex((bases + b"0" * (n % 2)).decode()), marks, *more])
    return struct.pack("<i", len(body)) + body


def encode_header(text: str, contigs: list[tuple[str, int]]) -> bytes:
    parts = [b"BAM\1", struct.pack("<i", len(text.encode())), text.encode(), struct.pack("<i", len(contigs))]
    for name, length in contigs:
        parts += [struct.pack("<i", len(name.encode()) + 1), name.encode(), b"\0", struct.pack("<i", length)]
    return b"".join(parts)


def decode_header(data: bytes) -> tuple[int, str, list[dict]] | None:
    """Its size, text and dictionary; None if the data end before it does."""
    if len(data) >= 4 and data[:4] != b"BAM\1":
        raise ValueError("not a BAM file")
    try:
        n = struct.unpack_from("<i", data, 4)[0]
        at, contigs = 12 + n, []
        for _ in range(struct.unpack_from("<i", data, 8 + n)[0]):
            size = struct.unpack_from("<i", data, at)[0]
            contigs.append({"contig": data[at + 4 : at + 3 + size].decode(), "length": struct.unpack_from("<i", data, at + 4 + size)[0]})
            at += 8 + size
    except struct.error:
        return None
    return at, data[8 : 8 + n].rstrip(b"\0").decode("utf-8", "replace"), contigs


def find_record(data: bytes, proof: int = 12, skip: int = 4) -> int | None:
    """Where a record starts in a stretch that begins anywhere.

    A place counts if ``proof`` records follow each other from there, each with a
    sound head. The result is the start after the first ``skip`` of them, so a
    chance match just before the first record does no harm. None if the stretch
    is too short to tell."""
    a = np.frombuffer(data, np.uint8)
    n = len(a) - 36
    if n <= 0:
        return None
    word = np.zeros(len(a) - 3, np.uint32)
    for i in range(4):
        word |= a[i : len(a) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    size, ref, pos, bases, mate, mate_pos = (word.view(np.int32)[k : k + n].astype(np.int64) for k in (0, 4, 8, 20, 24, 28))
    n_name, n_ops = a[12 : 12 + n].astype(np.int64), a[16 : 16 + n] + (a[17 : 17 + n].astype(np.int64) << 8)
    end = np.arange(n) + 35 + n_name
    sound = (np.minimum(np.minimum(ref, pos), np.minimum(mate, mate_pos)) >= -1) & (bases >= 0) & (n_name > 0)
    sound &= (32 + n_name + 4 * n_ops + (bases + 1) // 2 + bases <= size) & ((end >= len(a)) | (a[np.minimum(end, len(a) - 1)] == 0))
    for start in np.flatnonzero(sound).tolist():
        chain = [start]
        while len(chain) <= proof and chain[-1] < n and sound[chain[-1]]:
            chain.append(chain[-1] + 4 + int(size[chain[-1]]))
        if len(chain) > proof:
            return chain[skip]
    return None
