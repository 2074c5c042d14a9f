"""Quality rules on repetition inside a text.

A suffix array over the words of each text, with the longest common prefixes
(LCP) of neighbours, shows every passage that occurs more than once. The
deepest LCP interval that holds a suffix has as its value the larger of the
suffix's two neighbouring LCPs: the longest repeated passage that starts there.
The union of these passages gives the share of the text that is repeated.

The arrays are built for a block of texts at once: words of different texts
count as different, so no passage crosses texts. Ranks over 1, 2, 4, ... words
are made by sorting only the suffixes that still tie, and kept, since they give
the LCPs as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strandline.llm.words import NOT_SPACE, blocks, covered, find_words, hash_spans, mix, per_text

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_SHARE = 0.30
# Repeated passages count from this length on; shorter ones are usual in prose.
MIN_REPEAT = 5
MAX_REPEAT_SHARE = 0.40
# Words in the longest repeated passage, as a share of the text.
MAX_LONGEST_SHARE = 0.35


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``symbols``, and for k = 0, 1, ... ranks by which
    places are equal if and only if their next 2**k symbols are."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    head = np.ones(n, bool)
    head[1:] = ordered[1:] != ordered[:-1]
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    levels, width = [rank.copy()], 1
    alone = head & np.append(head[1:], True)
    slots = np.flatnonzero(~alone)
    while len(slots) and width < n:
        tied = order[slots]
        key = rank[tied] * (n + 2) + rank[np.minimum(tied + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        order[slots] = tied
        head = np.ones(len(slots), bool)
        head[1:] = key[1:] != key[:-1]
        rank[tied] = np.maximum.accumulate(np.where(head, slots, 0))
        levels.append(rank.copy())
        width *= 2
        slots = slots[~(head & np.append(head[1:], True))]
    return order, levels


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run of symbols from there
    that also starts at another place."""
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    order, levels = suffix_ranks(symbols)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[pairs], order[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rank = levels[k]
        x, y = np.minimum(a + common, n), np.minimum(b + common, n)
        common += np.where((rank[x] == rank[y]) & (rank[x] >= 0), 1 << k, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


_MEASURES = [T.StructField(x, T.LongType()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_words", "longest_repeat")]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    for rows, data, cuts in blocks(batches, "_text"):
        starts, ends, counts = find_words(data, cuts, NOT_SPACE)
        n_words = np.diff(counts)
        owner = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
        longest = longest_repeats(mix(hash_spans(data, starts, ends) + mix(owner + np.uint64(1))))
        at = np.arange(len(starts))
        wide, deep = longest >= WINDOW, longest >= MIN_REPEAT
        in_windows = covered(at[wide], at[wide] + WINDOW, len(at))
        in_repeats = covered(at[deep], at[deep] + longest[deep], len(at))
        most = np.zeros(len(n_words), np.int64)
        np.maximum.at(most, owner.astype(np.int64), longest)
        raw = data.tobytes()
        columns = [
            n_words,
            per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80), cuts),
            per_text(symbol[data], cuts),
            np.array([_repeated_lines(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], np.int64),
            per_text(in_windows, counts),
            per_text(in_repeats, counts),
            most,
        ]
        kept = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "_text"]
        names = [name for name in rows.schema.names if name != "_text"]
        yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in columns)], [*names, *(x.name for x in _MEASURES)])


def _verdict(found: DataFrame) -> DataFrame:
    few = F.col("n_words") < MIN_WORDS
    windows = F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * MAX_WINDOW_SHARE)
    repeats = (F.col("repeated_words") > F.col("n_words") * MAX_REPEAT_SHARE) | (F.col("longest_repeat") > F.col("n_words") * MAX_LONGEST_SHARE)
    return found.withColumn("base_failed", few | windows).withColumn("kept", ~(F.col("base_failed") | repeats))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measure every text and say whether it is kept.

    Returns doc_id, the measures, base_failed (under 20 words, or more than
    30 % of them in eight-word windows that occur twice) and kept (also false
    if repeated passages cover too much of the text or one of them is too
    long a part of it). A null text has no words and is not kept; each row is
    judged alone, so repeated ids stay; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    return _verdict(texts.mapInArrow(_measure, T.StructType([T.StructField("doc_id", T.LongType()), *_MEASURES])))


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows whose text passes the rules, with all their columns. Nothing is
    shuffled."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    texts = docs.select(row, F.col("text").cast("binary").alias("_text"))
    return _verdict(texts.mapInArrow(_measure, T.StructType([texts.schema["row"], *_MEASURES]))).where("kept").select("row.*")
