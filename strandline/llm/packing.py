"""Pack documents into token sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of lengths alone,
which has at most as many rows as a sequence has tokens. The configuration
program asks for the fewest patterns (sets of lengths that fit into a sequence)
that use up the histogram. It is solved by multiplicative weights: every length
has a price, a knapsack by dynamic programming finds the pattern worth most
beside the longest piece left, the hardest to place, and as much of it is taken
as the histogram allows; then prices rise for the lengths of which more is left
than of others. A price is the length itself, the optimal
one where no token is wasted, plus a weight that only decides between patterns
equally full. Each step is rounded down to whole sequences. The few thousand pieces left at the end, a number that does
not depend on the input, go where they fit best.

Pieces then find their places by their number among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.sharding import number_within
from strandline.llm.tokens import read_definition, worker_cache
from strandline.llm.words import blocks

SEQUENCE = 2048
END_ID = 0
_RATE = 0.5


def _dearest(price: np.ndarray, room: int) -> np.ndarray:
    """How often each length (the index; 0 is unused) occurs in the pattern of
    at most ``room`` tokens with the highest total price."""
    best = np.zeros(room + 1)
    for c in range(1, room + 1):
        best[c] = max(best[c - 1], (price[1 : c + 1] + best[c - 1 :: -1][:c]).max())
    pattern = np.zeros(room + 1, np.int64)
    c = room
    while c and best[c] > 0:
        if best[c] == best[c - 1]:
            c -= 1
            continue
        length = int((price[1 : c + 1] + best[c - 1 :: -1][:c]).argmax()) + 1
        pattern[length] += 1
        c -= length
    return pattern


def plan_patterns(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, as counts by length, and how many sequences use each; together
    they hold every piece of the histogram exactly once."""
    wanted = np.zeros(room + 1, np.int64)
    for length, n in histogram.items():
        wanted[length] = n
    left, used = wanted.copy(), []
    size = np.arange(room + 1, dtype=float)
    weight = np.ones(room + 1)
    while left.sum() > 4 * room:
        longest = int(np.flatnonzero(left)[-1])
        pattern = np.zeros(room + 1, np.int64)
        pattern[: room - longest + 1] = _dearest(np.where(left > 0, size * (1 + weight / room), -np.inf), room - longest)
        pattern[longest] += 1
        pattern = np.minimum(pattern, left)
        # Where a length ran out, the gap is filled with the longest that fit.
        gap = room - int(pattern @ np.arange(room + 1))
        while len(fits := np.flatnonzero(left[: gap + 1] > pattern[: gap + 1])):
            pattern[fits[-1]] += 1
            gap -= int(fits[-1])
        held = np.flatnonzero(pattern)
        times = int((left[held] // pattern[held]).min())
        left[held] -= times * pattern[held]
        used.append(({int(x): int(pattern[x]) for x in held}, times))
        share = left / np.maximum(wanted, 1)
        weight *= np.exp(_RATE * (share - share[wanted > 0].mean()))
        weight /= weight[wanted > 0].max()
    return used + [(x, 1) for x in _best_fit(left, room)]


def _best_fit(left: np.ndarray, room: int) -> list[dict[int, int]]:
    """Longest first, each piece into the fullest sequence that can take it."""
    open_: list[list[dict[int, int]]] = [[] for _ in range(room + 1)]
    some = np.zeros(room + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            fits = int(some[length:].argmax()) + length
            sequence = open_[fits].pop() if some[fits] else {}
            some[fits] = bool(open_[fits])
            free = (fits if sequence else room) - length
            sequence[length] = sequence.get(length, 0) + 1
            open_[free].append(sequence)
            some[free] = True
    return [x for group in open_ for x in group]


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(definition, room: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(definition.value, True)
        for rows, data, cuts in blocks(batches, "_text"):
            ids, until = cache.encode(data, cuts)
            sizes = np.diff(until) + 1
            pieces = -(-sizes // room)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * room
            length = np.minimum(sizes[doc] - start, room)
            flat = np.insert(ids, until[1:], END_ID).astype("<u4")
            low = until[doc] + doc + start
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
            columns = [rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _place(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = shared.value
        key = (length << 44) + first
        for rows in batches:
            size, rank = (rows.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(key, (size << 44) + rank, "right") - 1
            within = rank - first[at]
            found = [sequence[at] + within // each[at], offset[at] + within % each[at] * size]
            yield pa.RecordBatch.from_arrays([*rows.columns[:5], *map(pa.array, found)], [*rows.schema.names[:5], "sequence_id", "offset"])

    return run


def _places(patterns: list[tuple[dict[int, int], int]]) -> tuple[np.ndarray, ...]:
    """For runs of numbers within a length: the length, the run's first number,
    pieces in each sequence, the first sequence and the offset in it."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern.items():
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * times
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return tuple(table.T.copy())


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE) -> DataFrame:
    """Tokenise all documents and place them in sequences of ``room`` tokens.

    A document is its ids and an end id. Only one longer than a sequence is cut,
    into full pieces and a rest. ``tokenizer`` is the path of a JSON file.

    Returns per piece doc_id, piece, start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id
    and offset. A null or empty text is its end id alone; repeated ids are
    packed each; other columns are ignored; no documents give no rows.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    pieces = cut_lineage(texts.mapInArrow(_cut(sc.broadcast(read_definition(tokenizer)), room), _PIECE))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``room`` rows
    places = sc.broadcast(_places(plan_patterns(histogram, room)))
    numbered = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank", sum(histogram.values()))
    return numbered.mapInArrow(_place(places), f"{_PIECE}, sequence_id long, offset long")
