"""The best documents for each of many queries, by shared words.

A document scores by the rarity of the words it shares with a query, how often
it has them and how long it is. Scoring every document for every query exactly
would cost a lookup for each word of each pair, so most pairs are excluded first:

1. Some 2000 documents at a time get a signature: a table of bits with a column
   for each document. Every word of a document sets two bits of its column, and
   further ones if it occurs 2, 4 or 8 times. The table lies in memory by rows,
   so two rows say for one word which of the documents may have it.
2. Bits can be set by other words but never lack, so the weighted sum of the rows
   behind a query's words is an upper bound of each document's score.
3. Documents whose bound reaches the scores found so far are scored exactly.

Each task keeps its best documents for each query; these few rows are ranked at
the end. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.words import ALPHANUMERIC, blocks, find_words, hash_spans, mix

# Words of all queries that one search handles; more are searched in turns.
WORDS_AT_ONCE = 100_000

_ROWS = 4096
_PROBES = 2
_DOCS = 2048
# Occurrences from which a word sets further bits, and the most below the next.
_LEVELS = (1, 2, 4, 8)
_MOST = (1, 3, 7)
_LAST = (1 << 63) - 1


class Queries(NamedTuple):
    """Ids of some queries, all their words, and the words of each."""

    ids: pa.Array
    words: np.ndarray
    cuts: np.ndarray
    which: np.ndarray


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, cuts in blocks(batches, "_text"):
        starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
        words = hash_spans(data, starts, ends, fold=True).view(np.int64)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(counts))
        yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(owner)), pa.array(words)], ["item_id", "word"])


def _query_blocks(items: DataFrame, most: int) -> Iterator[Queries]:
    """Queries with their distinct words, in blocks of about ``most`` words."""
    kind = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", F.col("text").cast("binary").alias("_text"))
    words = cut_lineage(texts.mapInArrow(_item_words, f"item_id {kind}, word long").distinct())
    turns = math.ceil(words.count() / most)
    for turn in range(turns):
        found = words.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toArrow()
        if not found.num_rows:
            continue
        owner = found.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        item = owner.indices.to_numpy()
        order = np.argsort(item, kind="stable")
        distinct, which = np.unique(found.column("word").to_numpy().view(np.uint64), return_inverse=True)
        yield Queries(owner.dictionary, distinct, np.searchsorted(item[order], np.arange(len(owner.dictionary) + 1)), which[order])


def _count(shared) -> Callable:
    """In how many texts of a task each word occurs, and under -1 and -2 the
    texts that have words and the words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value.words
        maybe = np.zeros(1 << 16, bool)
        maybe[wanted & np.uint64(0xFFFF)] = True
        texts, total, held = 0, 0, np.zeros(len(wanted), np.int64)
        for _, data, cuts in blocks(batches, "_text"):
            starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
            texts += np.count_nonzero(np.diff(counts))
            total += len(starts)
            words = hash_spans(data, starts, ends, fold=True)
            spot = np.flatnonzero(maybe[words & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(wanted, words[spot]), len(wanted) - 1)
            same = wanted[at] == words[spot]
            owner = np.searchsorted(counts, spot[same], "right") - 1
            held += np.bincount(np.unique(owner * len(wanted) + at[same]) % len(wanted), minlength=len(wanted))
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(held[seen], [texts, total]))], ["word", "n"])

    return run


def _signature_rows(words: np.ndarray, level: int) -> list[np.ndarray]:
    key = mix(words + np.uint64(level + 1))
    return [((key >> np.uint64(16 * i)) % np.uint64(_ROWS)).astype(np.int64) for i in range(_PROBES)]


class _Block:
    """Documents with their signature and exact word counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, queries: Queries, texts: int, total: int):
        self.n = len(counts) - 1
        self.doc = mix(np.arange(1, self.n + 1, dtype=np.uint64))
        owner = np.repeat(np.arange(self.n), np.diff(counts))
        self.pairs, first, self.times = np.unique(mix(words ^ self.doc[owner]), return_index=True, return_counts=True)
        words, owner = words[first], owner[first]
        self.length = 10 + (90 * np.diff(counts) * texts) // max(total, 1)
        bits = np.zeros((_ROWS, self.n), bool)
        for level, least in enumerate(_LEVELS):
            often = self.times >= least
            for row in _signature_rows(words[often], level):
                bits[row, owner[often]] = True
        slices = np.packbits(bits, axis=1)
        self.maybe = [reduce(np.bitwise_and, (slices[r] for r in _signature_rows(queries.words, level))) for level in range(len(_LEVELS))]
        part = [0.0, *(1e9 * n / (1000 * n + 8 * self.length) for n in _MOST), 1e6]
        self.gain = [b - a for a, b in zip(part, part[1:])]

    def bounds(self, which: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What each document can score at most."""
        most = np.zeros(self.n)
        for gain, maybe in zip(self.gain, self.maybe):
            some = maybe[which]
            set_ = some.any(axis=1)
            if set_.any():
                most += gain * (weights[set_].astype(float) @ np.unpackbits(some[set_], axis=1, count=self.n))
        return most * (1 + 1e-9) + (most > 0)

    def scores(self, docs: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        out = np.zeros(len(docs), np.int64)
        step = max(1, (1 << 20) // len(words))
        for i in range(0, len(docs), step):
            some = docs[i : i + step]
            key = mix(words[:, None] ^ self.doc[some])
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            times = np.where(self.pairs[at] == key, self.times[at], 0)
            out[i : i + step] = (weights[:, None] * ((1_000_000_000 * times) // (1000 * times + 8 * self.length[some]))).sum(axis=0)
        return out


def _search(shared, top: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, texts, total = shared.value
        n = len(queries.ids)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * n

        def add(item: int, docs: np.ndarray, found: np.ndarray) -> None:
            scores, ids = np.concatenate([best[item][0], found[found > 0]]), np.concatenate([best[item][1], docs[found > 0]])
            first = np.lexsort((ids, -scores))[:top]
            best[item] = scores[first], ids[first]

        for rows, data, cuts in blocks(batches, "_text"):
            starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
            words, ids = hash_spans(data, starts, ends, fold=True), rows.column("_doc").to_numpy()
            for low in range(0, len(ids), _DOCS):
                doc, count = ids[low : low + _DOCS], counts[low : low + _DOCS + 1]
                if count[0] == count[-1]:
                    continue
                block = _Block(words[count[0] : count[-1]], count - count[0], queries, texts, total)
                for item in range(n):
                    which = queries.which[queries.cuts[item] : queries.cuts[item + 1]]
                    weight, word = weights[which], queries.words[which]
                    bound = block.bounds(which, weight)
                    left = np.flatnonzero(bound)
                    if len(best[item][0]) < top and len(left) > top:
                        # The likeliest first: they exclude most of the others.
                        order = np.argpartition(-bound[left], top)
                        likely, left = left[order[:top]], left[order[top:]]
                        add(item, doc[likely], block.scores(likely, word, weight))
                    if len(best[item][0]) == top:
                        left = left[bound[left] >= best[item][0][-1]]
                    if len(left):
                        add(item, doc[left], block.scores(left, word, weight))
        owner = np.repeat(np.arange(n), [len(s) for s, _ in best])
        scores, ids = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(owner)), pa.array(ids), pa.array(scores)], ["item_id", "_doc", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """The ``top`` documents for each item, of all documents, by shared words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z. With N texts that have words, L words in them, and df texts with a word,
    the word's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A text of n
    words with tf of them equal to that word adds ``weight * (10^9 * tf div
    (1000 * tf + 8m))``, where ``m = 10 + 90 * n * N div L``.

    Returns item_id, rank (from 1), doc_id and score. Documents that score 0
    are left out, so an item may have fewer rows or none. Equal scores follow
    doc_id, null last; rows with the same doc_id are documents of their own. Items
    with the same id are one item with the words of all. A null text has no
    words; other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_doc"), F.col("text").cast("binary").alias("_text"))
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, _doc long, score long")
    for queries in _query_blocks(items, words_at_once):
        counted = texts.select("_text").mapInArrow(_count(sc.broadcast(queries)), "word long, n long").groupBy("word").agg(F.sum("n"))
        counts = dict(counted.collect())  # at most a row for each word of the queries
        n = counts.get(-1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.words))], np.int64)
        shared = sc.broadcast((queries, weights, n, counts.get(-2, 0)))
        found = found.union(texts.mapInArrow(_search(shared, top), found.schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "_doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", F.nullif("_doc", F.lit(_LAST)).alias("doc_id"), "score")
