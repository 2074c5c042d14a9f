"""Find benchmark text inside training documents.

Each benchmark item is cut into windows of consecutive words, and a document is
searched for exact occurrences of any window. This is a set join with a prefix
filter: a document that holds a whole window holds its rarest word, so only
that word is looked up. Words are ranked by their count in all documents. Where
the rarest word occurs, its position in the window gives the one place where
the window can lie, the window's length must fit into the text there, and only
then are the words compared one by one.

The windows are sent to the tasks in blocks of bounded size. One block holds
the windows of about ten thousand benchmark items; with more, the documents are
read once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.words import ALPHANUMERIC, blocks, covered, find_words, hash_spans

WINDOW = 10
WINDOWS_PER_BLOCK = 500_000
_PAIRS_AT_ONCE = 1 << 20
_RESULT = "doc_id long, n_words long, hit_from array<int>, hit_to array<int>, items array<string>"


@dataclass
class Windows:
    """Distinct windows: their words (0 beyond the length), and their items."""

    words: np.ndarray
    lengths: np.ndarray
    item_cuts: np.ndarray
    items: list[str]

    def keyed(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rarest words in order, cuts between their windows, and for each of
        these the window and the word's place in it."""
        known = np.array(sorted(counts), np.uint64)
        often = np.array([counts[int(w)] for w in known], np.int64)
        count = np.full(self.words.shape, np.iinfo(np.int64).max)
        if len(known):
            at = np.minimum(np.searchsorted(known, self.words), len(known) - 1)
            count = np.where(known[at] == self.words, often[at], 0)
        count[np.arange(self.words.shape[1]) >= self.lengths[:, None]] = np.iinfo(np.int64).max
        place = count.argmin(1)
        rarest = self.words[np.arange(len(place)), place]
        order = np.argsort(rarest, kind="stable")
        keys, first = np.unique(rarest[order], return_index=True)
        return keys, np.append(first, len(order)), order, place[order]


def _windows(items: list[tuple[str, bytes]], width: int) -> Windows:
    texts = pa.array([t for _, t in items], pa.binary())
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    cuts = np.cumsum([0, *(len(t) for _, t in items)])
    starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
    hashes = np.append(hash_spans(data, starts, ends, fold=True), np.zeros(width, np.uint64))
    sizes = np.diff(counts)
    own = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    item = np.repeat(np.arange(len(items)), own)
    start = counts[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(own) - own, own)
    lengths = np.minimum(sizes[item], width)
    words = np.where(np.arange(width) < lengths[:, None], hashes[start[:, None] + np.arange(width)], np.uint64(0))
    words, first, which = np.unique(words, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    return Windows(words, lengths[first], np.searchsorted(which.ravel()[order], np.arange(len(first) + 1)), [items[i][0] for i in item[order]])


def window_blocks(benchmark: DataFrame, width: int, most: int) -> Iterator[Windows]:
    """Cut the items' windows into blocks of about ``most``; at least one."""
    held: list[tuple[str, bytes]] = []
    size = done = 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null").toLocalIterator():
        held.append((str(row[0]), bytes(row[1])))
        size += len(row[1]) // 2 + 1  # it can't have more words
        if size >= most:
            yield _windows(held, width)
            held, size, done = [], 0, done + 1
    if held or not done:
        yield _windows(held, width)


def _count(vocabulary) -> Callable:
    """Occurrences of the vocabulary's words in the texts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = vocabulary.value
        total = np.zeros(len(wanted), np.int64)
        for _, data, cuts in blocks(batches, "_text"):
            starts, ends, _ = find_words(data, cuts, ALPHANUMERIC)
            hashes = hash_spans(data, starts, ends, fold=True)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])

    return run


def _lists(values: np.ndarray | list, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _matches(hashes: np.ndarray, counts: np.ndarray, windows: Windows, keys: tuple) -> tuple[np.ndarray, np.ndarray]:
    """First words and windows of all exact occurrences in a block of texts."""
    rare, cuts, window, place = keys
    if not len(rare) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[rare & np.uint64(0xFFFF)] = True
    spot = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
    key = np.minimum(np.searchsorted(rare, hashes[spot]), len(rare) - 1)
    same = rare[key] == hashes[spot]
    spot, key = spot[same], key[same]
    many = np.cumsum(cuts[key + 1] - cuts[key])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    i = 0
    while i < len(spot):
        j = max(i + 1, int(np.searchsorted(many, (many[i - 1] if i else 0) + _PAIRS_AT_ONCE, "right")))
        each = cuts[key[i:j] + 1] - cuts[key[i:j]]
        pair = np.repeat(cuts[key[i:j]] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        at = np.repeat(spot[i:j], each)
        w, first = window[pair], at - place[pair]
        text = np.searchsorted(counts, at, "right") - 1
        fits = (first >= counts[text]) & (first + windows.lengths[w] <= counts[text + 1])
        w, first = w[fits], first[fits]
        for k in range(windows.words.shape[1]):
            equal = (k >= windows.lengths[w]) | (hashes[np.minimum(first + k, len(hashes) - 1)] == windows.words[w, k])
            w, first = w[equal], first[equal]
        found.append((first, w))
        i = j
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _search(shared) -> Callable:
    """Add the occurrences of one block of windows to what is known already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, keys = shared.value
        for rows, data, cuts in blocks(batches, "_text"):
            n = rows.num_rows
            starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
            first, window = _matches(hash_spans(data, starts, ends, fold=True), counts, windows, keys)
            before = [rows.column(c) for c in ("hit_from", "hit_to", "items")]
            known = counts[pc.list_parent_indices(before[0]).to_numpy()]
            spans = [np.concatenate([x, known + b.flatten().to_numpy()]) for x, b in ((first, before[0]), (first + windows.lengths[window], before[1]))]
            hit = np.concatenate([[False], covered(*spans, len(starts)), [False]])
            # Runs end where texts do: a break is put between texts.
            edge = np.zeros(len(starts) + 1, bool)
            edge[counts] = True
            begin = np.flatnonzero(hit[1:] & (~hit[:-1] | edge))
            end = np.flatnonzero(hit[:-1] & (~hit[1:] | edge))
            texts = np.searchsorted(counts, begin, "right") - 1
            named: dict[int, set[str]] = {i: set(x) for i, x in enumerate(before[2].to_pylist()) if x}
            of = np.searchsorted(counts, first, "right") - 1
            for t, w in np.unique(np.stack([of, window], 1), axis=0).tolist():
                named.setdefault(t, set()).update(windows.items[windows.item_cuts[w] : windows.item_cuts[w + 1]])
            items = [(t, x) for t in sorted(named) for x in sorted(named[t])]
            columns = [
                rows.column("doc_id"),
                pa.array(np.diff(counts), pa.int64()),
                _lists(begin - counts[texts], texts, n, pa.int32()),
                _lists(end - counts[texts], texts, n, pa.int32()),
                _lists([x for _, x in items], np.array([t for t, _ in items], np.int64), n, pa.string()),
                rows.column("_text"),
            ]
            names = ["doc_id", "n_words", "hit_from", "hit_to", "items", "_text"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Find every window of ``width`` benchmark words in every document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z. An item of fewer words is one window; an item without words has none.

    Returns per document doc_id, n_words, hit_from and hit_to (runs of words
    that lie in an occurrence, end exclusive) and items (ids of the items found,
    as sorted strings). A null text has no words; repeated ids give a row each;
    an empty benchmark finds nothing; other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    none = F.array().cast("array<int>")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    state = texts.select("doc_id", F.lit(0).cast("long").alias("n_words"), none.alias("hit_from"), none.alias("hit_to"), F.array().cast("array<string>").alias("items"), "_text")
    for i, windows in enumerate(window_blocks(benchmark, width, windows_per_block)):
        counts: dict[int, int] = {}
        vocabulary = np.unique(windows.words[windows.words != 0])
        if len(vocabulary):
            counted = texts.select("_text").mapInArrow(_count(sc.broadcast(vocabulary)), "word long, n long").groupBy("word").agg(F.sum("n"))
            counts = {word % (1 << 64): n for word, n in counted.collect()}  # at most the block's vocabulary
        state = cut_lineage(state) if i else state
        state = state.mapInArrow(_search(sc.broadcast((windows, windows.keyed(counts)))), f"{_RESULT}, _text binary")
    return state.drop("_text")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside a benchmark window), n_items,
    items_sha256 (of the comma-joined item ids) and contaminated."""
    found = find_benchmark_text(docs, benchmark)
    length = F.aggregate(F.zip_with("hit_from", "hit_to", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return found.select(
        "doc_id",
        "n_words",
        length.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_from") > 0).alias("contaminated"),
    )
