"""What each quality filter removes, alone and after the others.

Filters overlap: what one removes, another would have removed too. How much a
filter costs depends on its place in the order, so all orders are reported. The
documents are only read once. Each is reduced to which filters it fails, and the
documents of a part with the same pattern are counted, which gives a table of
2 x 2 x 2 x 2 x 2 counts. Every figure of every order is a sum over that table
with each filter held at pass, at fail or at both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.words import NOT_SPACE, blocks, find_words, hash_spans, mix, per_text

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_PARTS_AT_ONCE = 64
_LAST = (1 << 63) - 1

_CAPITAL = np.zeros(256, bool)
_CAPITAL[0x41:0x5B] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``_text`` by ``fails``: a bit for each of the filters A to D."""
    for rows, data, cuts in blocks(batches, "_text"):
        starts, ends, counts = find_words(data, cuts, NOT_SPACE)
        n = np.diff(counts)
        owner = np.repeat(np.arange(len(n)), n)
        words = hash_spans(data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
        distinct = np.bincount(owner[np.unique(words, return_index=True)[1]], minlength=len(n))
        fails = [
            n < LEAST_WORDS,
            100 * distinct < LEAST_DISTINCT_PERCENT * n,
            100 * per_text(_CAPITAL[data], cuts) > MOST_CAPITALS_PERCENT * per_text(_CHARACTER[data], cuts),
            per_text(_SYMBOL[data], cuts) > 0,
        ]
        pattern = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
        yield rows.set_column(rows.schema.get_field_index("_text"), "fails", pa.array(pattern, pa.int32()))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and pattern of failed filters: the documents, and how many of
    them are labelled good and toxic. See ``audit_filters``."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    same_text = ["_hash", "_crc", "_size"]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("_doc"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.xxhash64(text).alias("_hash"),
        F.crc32(text).alias("_crc"),
        F.octet_length(text).alias("_size"),
        text.alias("_text"),
    )
    names = ["_doc", "part", *same_text]
    judged = rows.mapInArrow(_judge, "_doc long, part string, _hash long, _crc long, _size int, fails int")
    # Equal rows are counted first, so none of the joins below has a frequent key.
    rows = cut_lineage(judged.groupBy(*names, "fails").agg(F.count("*").alias("n")))
    order = F.coalesce("_doc", F.lit(_LAST))
    first = rows.groupBy(*same_text).agg(F.min(order).alias("_order")).withColumn("first", F.lit(True))
    rows = rows.withColumn("_order", order).join(first, [*same_text, "_order"], "left")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_key"))
    marks = marks.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.withColumn("_key", F.coalesce("_doc", "_hash")).join(marks, "_key", "left")

    def marked(name: str):
        return F.sum(F.when(F.col("_doc").isNotNull() & (F.col(name) == 1), F.col("n")).otherwise(0)).alias(name)

    fails = F.col("fails") + F.when(F.col("first"), 0).otherwise(1 << 4)
    return rows.groupBy("part", fails.alias("fails")).agg(F.sum("n").alias("n"), marked("good"), marked("toxic"))


def _steps(filters: str) -> tuple[list[tuple[str, int]], np.ndarray, dict[str, np.ndarray]]:
    """All orders and steps, the filter of each step, and for each figure how it
    holds the filters: an array of steps x filters x (pass, fail)."""
    steps, at = [], []
    held: dict[str, list] = {"kept": [], "removed": [], "fails": [], "unique_fails": []}
    for order in permutations(filters):
        for step, name in enumerate(order):
            steps.append(("".join(order), step + 1))
            at.append(filters.index(name))
            before = order[:step]
            held["kept"].append([_PASS if f == name or f in before else _ALL for f in filters])
            held["removed"].append([_FAIL if f == name else _PASS if f in before else _ALL for f in filters])
            held["fails"].append([_FAIL if f == name else _ALL for f in filters])
            held["unique_fails"].append([_FAIL if f == name else _PASS for f in filters])
    return steps, np.array(at), {name: np.array(x, np.int64) for name, x in held.items()}


def _report(filters: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, at, held = _steps(filters)
        axes = "abcdefgh"[: len(filters)]
        sums = f"pk{axes}," + ",".join(f"s{a}" for a in axes) + "->kps"
        for batch in batches:
            for low in range(0, batch.num_rows, _PARTS_AT_ONCE):
                rows = batch.slice(low, _PARTS_AT_ONCE)
                counts = np.zeros((rows.num_rows, 3, 1 << len(filters)), np.int64)
                for part, cells in enumerate(rows.column("cells").to_pylist()):
                    for cell in cells:
                        counts[part, :, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
                # The lowest bit is the first filter, but the last axis of a reshaped array.
                cube = counts.reshape(rows.num_rows, 3, *[2] * len(filters)).transpose(0, 1, *range(len(filters) + 1, 1, -1))
                found = {name: np.einsum(sums, cube, *x.transpose(1, 0, 2), optimize=True) for name, x in held.items()}
                removed, good, toxic = found["removed"]
                shapley = np.stack([removed[:, at == f].sum(axis=1) for f in range(len(filters))], 1)[:, at]
                figures = [found["kept"][0], removed, found["fails"][0] - removed, found["unique_fails"][0], good, toxic, shapley]
                part = rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), len(steps))))
                order, step = (pa.array(list(x) * rows.num_rows, kind) for x, kind in zip(zip(*steps), (pa.string(), pa.int32())))
                names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
                yield pa.RecordBatch.from_arrays([part, order, step, *(pa.array(x.ravel()) for x in figures)], names)

    return run


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Report every order of up to eight filters from the counts of each pattern.

    ``counts`` has part, fails (a bit for each filter, the first lowest), n, good
    and toxic. For the result see ``audit_filters``."""
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    figures = ", ".join(f"{x} long" for x in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return parts.mapInArrow(_report(filters), f"part string, filter_order string, step int, {figures}")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters in each of their 120 orders to every source's documents.

    A document fails A with under 200 words, B if under half of its words are
    distinct, C if over 2 % of its characters are capitals (A-Z), D with any of
    ``#$%&*|``, and E if a document with a smaller id has the same text.

    Returns for each part (source; null is the empty string), filter_order and
    step: kept after the step, removed by it, redundant (fails its filter but had
    gone before), unique_fails (fails no other filter), good_lost and toxic_lost
    (removed documents labelled so), and shapley (removed by the step's filter,
    summed over all orders).

    A null text is empty. A null id comes after all others and has no labels; rows
    with the same id aren't copies of each other. Of several labels for one id, any
    counts. Other columns are ignored, and no documents give no rows.
    """
    return interactions(failure_counts(docs, labels))
