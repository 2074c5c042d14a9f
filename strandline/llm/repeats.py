"""Remove passages that an earlier document holds already.

Every byte goes that lies in a string of ``span`` bytes which also starts in a
document with a smaller id. Sorting all suffixes of a corpus to find them would
move many times its size, so only a cover of the suffixes is compared first:

1. Each string of ``span`` bytes is represented by the least hash among the
   shorter pieces in it. Equal strings have equal representatives, neighbouring
   strings mostly share theirs, and so a text gives a key for about every 16
   bytes. Keys that occur in one document only are dropped, and nearly all the
   text with them.
2. The strings behind the other keys are sorted one bucket (key) at a time, in
   the order of their documents; all but the first document's are repeats.
3. The repeats of a document are joined to its text and cut out.

Exact copies of whole documents are found by their hash and need no step 2.

Steps 1 and 2 first settle what they can inside a block of texts. Of a passage
that many documents share, each block then sends a single copy, so a passage in
a third of all documents doesn't fill one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.words import _CODES, _powers, blocks, covered, mix, per_text

SPAN = 50
_SEGMENT = 1 << 16
# Strings that one row carries at most.
_RUN = 256
_LAST = (1 << 63) - 1
# Keys keep 48 bits, which compress better; a chance match only costs time.
_KEY = np.uint64((1 << 48) - 1)
# Within one text, 32 bits tell them apart well enough.
_LOW = np.uint64((1 << 32) - 1)


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each place that has as many."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def _hashes(data: np.ndarray, width: int, least_of: int = 1) -> np.ndarray:
    """For each place the least hash among ``least_of`` successive pieces of
    ``width`` bytes from there; 0 where the data end before."""
    out = np.zeros(len(data), np.uint64)
    reach = width + least_of - 1
    for low in range(0, len(data) - reach + 1, _SEGMENT):
        h, have = _rolling(data[low : low + _SEGMENT + reach - 1], width), 1
        while have * 2 <= least_of:
            h, have = np.minimum(h[:-have], h[have:]), have * 2
        if have < least_of:
            h = np.minimum(h[: -(least_of - have)], h[least_of - have :])
        out[low : low + len(h)] = h
    return out


def _runs(data: np.ndarray, cuts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of successive strings with one key: first and last-plus-one start,
    the key and the text."""
    piece = max(1, span // 3)
    keys = _hashes(data, piece, span - piece + 1)
    short = covered(np.maximum(cuts[1:] - span + 1, cuts[:-1]), cuts[1:], len(data))
    change = np.zeros(len(data) + 1, bool)
    change[1:-1] = (keys[1:] != keys[:-1]) | (short[1:] != short[:-1])
    change[cuts] = True
    edges = np.flatnonzero(change)
    first, last = edges[:-1], edges[1:]
    whole = ~short[first]
    first, last = first[whole], last[whole]
    return first, last, keys[first] & _KEY, np.searchsorted(cuts, first, "right") - 1


def _keys(span: int) -> Callable:
    """Rows (at, doc, key): what other blocks must see of a key, at its own
    place and without ``key``; and keys known to be shared, anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, cuts in blocks(batches, "_text"):
            _, _, key, text = _runs(data, cuts, span)
            order = np.argsort(key, kind="stable")
            key, text = key[order], text[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
            key, text = key[new], text[new]
            doc, part = (rows.column(c).to_numpy()[text] for c in ("_doc", "_part"))
            head = np.ones(len(key), bool)
            head[1:] = key[1:] != key[:-1]
            shared = ~(head & np.append(head[1:], True)[: len(head)])
            at = np.concatenate([key[head], mix(key[shared] ^ mix(doc[shared].view(np.uint64))) & _KEY]).view(np.int64)
            known = np.concatenate([np.zeros(head.sum(), np.int64), (key[shared] & _LOW).view(np.int64)])
            empty = np.arange(len(at)) < head.sum()
            own = [pa.array(np.concatenate([x[head], x[shared]])) for x in (doc, part)]
            yield pa.RecordBatch.from_arrays([pa.array(at), *own, pa.array(known, mask=empty)], ["at", "_doc", "_part", "key"])

    return run


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that more than one document holds, from rows in the order of ``at``
    and document. The first and last of a batch pass unchecked; the next step
    finds out."""
    for rows in batches:
        at, doc, part = (rows.column(c).to_numpy() for c in ("at", "_doc", "_part"))
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
        at, doc, part, key = at[new], doc[new], part[new], rows.column("key").filter(pa.array(new))
        known = pc.is_valid(key).to_numpy(zero_copy_only=False)
        same = np.ones(len(at) + 1, bool)
        same[1:-1] = at[1:] == at[:-1]
        keep = known | same[1:] | same[:-1]
        value = np.where(known, pc.fill_null(key, 0).to_numpy(), at)
        yield pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(part[keep]), pa.array(value[keep].astype(np.uint32).view(np.int32))], ["_doc", "_part", "key"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which otherwise make up most of what is shuffled."""
    for rows in batches:
        texts = pa.array([zlib.compress(x, 6) for x in rows.column("_text").to_pylist()], pa.binary())
        yield rows.set_column(rows.schema.get_field_index("_text"), "_text", texts)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = pa.array([zlib.decompress(x) for x in rows.column("_text").to_pylist()], pa.binary())
        yield rows.set_column(rows.schema.get_field_index("_text"), "_text", texts)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges [first, last), and the range of each."""
    sizes = last - first
    which = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(which)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes), which


def _joined(mask: np.ndarray, place: np.ndarray, group: np.ndarray, most: int = _LAST) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one index of each stretch where ``mask`` holds, the
    places follow each other and the group is the same."""
    new = np.ones(len(mask) + 1, bool)
    new[1:-1] = (place[1:] != place[:-1] + 1) | (group[1:] != group[:-1]) | (mask[1:] != mask[:-1])
    if most < len(mask):
        new[:-1] |= place % most == 0
    edges = np.flatnonzero(new)
    keep = mask[edges[:-1]] if len(mask) else np.zeros(0, bool)
    return edges[:-1][keep], edges[1:][keep]


def _place(crc: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A text's checksum and a place in it as one number: rows with the same id
    but another text have other places."""
    return (crc << 32) | low


_ASKED = "at long, _doc long, place long, n int, string binary"
_ASKED_NAMES = ["at", "_doc", "place", "n", "string"]


def _strings(span: int) -> Callable:
    """Strings behind shared keys: those that a smaller document of the block
    holds are settled (``string`` is null), the others are sent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, cuts in blocks(_unpacked(batches), "_text"):
            first, last, key, text = _runs(data, cuts, span)
            flat = rows.column("keys")
            owner = pc.list_parent_indices(flat).to_numpy().astype(np.uint64)
            wanted = np.unique(mix(flat.flatten().to_numpy().view(np.uint32).astype(np.uint64) ^ mix(owner + np.uint64(1))))
            own = mix((key & _LOW) ^ mix(text.astype(np.uint64) + np.uint64(1)))
            doc, crc = rows.column("_doc").to_numpy(), rows.column("_crc").to_numpy()
            # Equal rows have equal repeats, so one of them asks for all.
            asks = np.zeros(len(doc), bool)
            asks[np.unique(mix(doc.view(np.uint64)) ^ crc.view(np.uint64), return_index=True)[1]] = True
            copied = rows.column("copied")
            parent = pc.list_parent_indices(copied).to_numpy()
            whole = np.unique(parent[(crc[parent] == copied.flatten().to_numpy()) & (np.diff(cuts)[parent] >= span)])
            hit = asks[text] & ~np.isin(text, whole)
            whole = whole[asks[whole]]
            n = (np.diff(cuts)[whole] - span + 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (mix(doc[whole].view(np.uint64)).view(np.int64), doc[whole], _place(crc[whole], 0), n)] + [pa.nulls(len(whole), pa.binary())], _ASKED_NAMES)
            hit &= wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own if len(wanted) else False
            place, run_ = _spread(first[hit], last[hit])
            if not len(place):
                continue
            key, text = key[hit], text[hit]
            settled = _seen_before(_hashes(data, span)[place], doc[text[run_]])
            out = []
            for mask, group in ((settled, text[run_]), (~settled, run_)):
                a, b = _joined(mask, place, group, _LAST if mask is settled else _RUN)
                t = text[run_[a]]
                low, high = place[a], place[b - 1] + 1
                string = [None] * len(a) if mask is settled else [data[x : y + span - 1].tobytes() for x, y in zip(low.tolist(), high.tolist())]
                # Buckets may hold several keys, so fewer bits will do.
                at = (mix(doc[t].view(np.uint64)) if mask is settled else key[run_[a]]) & _LOW
                out.append([pa.array(at.view(np.int64)), pa.array(doc[t]), pa.array(_place(crc[t], low - cuts[t])), pa.array((high - low).astype(np.int32)), pa.array(string, pa.binary())])
            for columns in out:
                yield pa.RecordBatch.from_arrays(columns, _ASKED_NAMES)

    return run


def _seen_before(strings: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same string."""
    order = np.lexsort((doc, strings))
    head = np.ones(len(order), bool)
    head[1:] = strings[order[1:]] != strings[order[:-1]]
    least = doc[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    out = np.empty(len(order), bool)
    out[order] = doc[order] > least
    return out


def _settle(span: int) -> Callable:
    """Sort the strings of one bucket after another. Rows come in the order of
    bucket and document; what a bucket has shown so far is carried along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen, holder = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows in batches:
            done = rows.filter(pc.is_null(rows.column("string")))
            yield done.select(["_doc", "place", "n"])
            rows = rows.filter(pc.is_valid(rows.column("string")))
            for part, data, cuts in blocks(iter([rows]), "string"):
                at, doc, start = (part.column(c).to_numpy() for c in ("at", "_doc", "place"))
                place, row = _spread(cuts[:-1], cuts[1:] - span + 1)
                strings = _hashes(data, span)[place]
                carried = (seen, holder) if at[0] == bucket else (seen[:0], holder[:0])
                all_strings, all_docs = np.concatenate([carried[0], strings]), np.concatenate([carried[1], doc[row]])
                repeat = _seen_before(all_strings, all_docs)
                a, b = _joined(repeat[len(carried[0]) :], place, row)
                r = row[a]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[r], start[r] + place[a] - cuts[r], (b - a).astype(np.int32))], ["_doc", "place", "n"])
                same = np.concatenate([np.full(len(carried[0]), at[0] == at[-1]), at[row] == at[-1]])
                bucket = at[-1]
                seen, first = np.unique(all_strings[same & ~repeat], return_index=True)
                holder = all_docs[same & ~repeat][first]

    return run


def _cut(span: int, as_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, cuts in blocks(_unpacked(batches), "_text"):
            spans, crc = rows.column("spans"), rows.column("_crc").to_numpy()
            text = pc.list_parent_indices(spans).to_numpy()
            place, n = (spans.flatten().field(c).to_numpy() for c in ("place", "n"))
            own = (place >> 32) & 0xFFFFFFFF == crc[text]
            low = cuts[text[own]] + (place[own] & 0xFFFFFFFF)
            gone = covered(low, low + n[own] + span - 1, len(data))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = cuts[:-1][cuts[:-1] < len(data)]
            begins[heads] = gone[heads]
            removed = per_text(gone, cuts)
            left, ends = data[~gone].tobytes(), np.concatenate([[0], np.cumsum(np.diff(cuts) - removed)])
            kept = [left[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            kept = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(cuts)), pa.array(removed), pa.array(per_text(begins, cuts)), kept, rows.column("rest")], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"])

    return run


def _part(crc: Column) -> Column:
    """Tells documents without an id apart; 0 for all others."""
    return F.when(F.col("_doc") == _LAST, crc).otherwise(0).alias("_part")


def remove_repeats(docs: DataFrame, span: int = SPAN, as_text: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Cut out every byte covered by a string of ``span`` bytes that also starts
    in a document with a smaller id; strings are judged on the texts as given.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept
    (what is left: bytes, or with ``as_text`` a string without the parts of
    characters that a cut leaves), and the columns named in ``carry`` as they
    are, in the struct rest. A null text is empty; a null id comes after
    all others; rows with the same id don't take from each other; texts under
    ``span`` bytes stay whole; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_doc"), F.crc32(text).alias("_crc"), text.alias("_text"), F.struct(F.lit(None).cast("int").alias("_"), *(F.col(f"`{c}`") for c in carry or [])).alias("rest"))
    texts = texts.select("_doc", _part(F.col("_crc")), "_crc", "_text", "rest")
    own, same = ["_doc", "_part"], ["_crc", "_hash", "_size"]
    named = texts.select(*own, "_crc", F.xxhash64("_text").alias("_hash"), F.octet_length("_text").alias("_size")).where(F.col("_size") >= span)
    copies = named.join(named.groupBy(*same).agg(F.min("_doc").alias("_first")), same).where("_doc > _first").select(*own, F.lit(None).cast("int"), "_crc").distinct()

    keys = texts.select(*own, "_text").mapInArrow(_keys(span), "at long, _doc long, _part long, key long").repartition("at").sortWithinPartitions("at", *own)
    keys = keys.mapInArrow(_shared_keys, "_doc long, _part long, key int").withColumn("copied", F.lit(None).cast("long"))
    keys = keys.union(copies).groupBy(*own).agg(F.collect_list("key").alias("keys"), F.collect_list("copied").alias("copied"))
    # Both joins with the texts are on the same key, so these are shuffled once.
    texts = texts.mapInArrow(_packed, texts.schema)
    strings = texts.join(keys.hint("merge"), own).mapInArrow(_strings(span), _ASKED)
    repeats = strings.repartition("at").sortWithinPartitions("at", "_doc").mapInArrow(_settle(span), "_doc long, place long, n int")
    spans = repeats.groupBy("_doc", _part(F.shiftrightunsigned("place", 32))).agg(F.collect_set(F.struct("place", "n")).alias("spans"))
    none = F.array().cast("array<struct<place:long,n:int>>")
    found = texts.join(spans.hint("merge"), own, "left")
    found = found.select(F.nullif("_doc", F.lit(_LAST)).alias("doc_id"), "_crc", "_text", "rest", F.coalesce("spans", none).alias("spans"))
    return found.mapInArrow(_cut(span, as_text), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}, rest {texts.schema['rest'].dataType.simpleString()}")
