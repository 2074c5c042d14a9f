"""Language of texts by fusing what text, markup, address and host say.

The text gives a likelihood for each language, from hashed byte trigrams. What
the markup declares and what the address suggests count as far as they agree
with the texts of the whole table: a grouped aggregation gives how often each
declared value goes with each language. The host gives the prior. A host with
few pages leans on its domain, and a domain on all hosts; a record's own text
is taken out of its prior, so it doesn't count twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.common import cut_lineage
from strandline.llm.repeats import _hashes
from strandline.llm.words import blocks, text_bytes

# Labelled texts that the likelihoods are learnt from, at most.
SAMPLE = 4000
_BUCKETS = 1 << 16
# Trigrams aren't independent: a long text counts as so many at most.
_EFFECTIVE = 40
# Records that a host's or a domain's prior weighs as much as its parent's.
_PRIOR = 5.0


def _trigrams(data: np.ndarray) -> np.ndarray:
    low = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    return (_hashes(low, 3) % np.uint64(_BUCKETS)).astype(np.int64)


def learn_likelihoods(texts: list[bytes], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Names of the languages and log likelihoods by language and trigram."""
    names = sorted(set(languages))
    table = np.ones((len(names), _BUCKETS)) * 0.1
    for i, name in enumerate(names):
        data, _ = text_bytes(pa.array([t for t, x in zip(texts, languages) if x == name], pa.binary()))
        table[i] += np.bincount(_trigrams(data), minlength=_BUCKETS)
    return names, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _likelihoods(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for rows, data, cuts in blocks(batches, "_text"):
            codes = _trigrams(data)
            n = np.diff(cuts)
            odds = np.zeros((len(n), len(table)))
            for i, language in enumerate(table):
                sums = np.concatenate([[0], np.cumsum(language[codes], dtype=np.float64)])
                odds[:, i] = sums[cuts[1:]] - sums[cuts[:-1]]
            odds *= (_EFFECTIVE / (n + _EFFECTIVE))[:, None]
            odds = np.exp(odds - odds.max(1, keepdims=True))
            odds = np.maximum(odds / odds.sum(1, keepdims=True), 1e-9)
            keep = [c for c in rows.schema.names if c != "_text"]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * len(table), pa.int32()), pa.array(odds.ravel()))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), lists], [*keep, "by_text"])

    return run


def _sums(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Expected records of each language by ``key``."""
    return rows.groupBy(key).agg(F.array(*(F.sum(F.col("by_text")[i]) for i in range(n))).alias(f"{key}_sums"))


def _share(sums: Column, parent: Column) -> Column:
    """Shares by language, smoothed towards those of the parent."""
    total = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x) + _PRIOR
    return F.zip_with(sums, parent, lambda x, p: (F.greatest(x, F.lit(0.0)) + _PRIOR * p) / total)


def identify_languages(records: DataFrame, likelihoods: tuple[list[str], np.ndarray]) -> DataFrame:
    """Find the language of every record.

    ``records`` has text, declared (language in the markup), suffix (what the
    address ends in or names as its language), host and domain; each may be
    null and then says nothing. Other columns are returned as they are, with
    language, probability and text_language (by the text alone). A null text
    leaves the decision to the other evidence.
    """
    names, table = likelihoods
    n, own = len(names), [c for c in records.columns if c != "text"]
    rows = records.select(*own, F.col("text").cast("binary").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    rows = cut_lineage(rows.mapInArrow(_likelihoods(records.sparkSession.sparkContext.broadcast(table)), f"{schema}, by_text array<double>"))
    overall = rows.agg(*(F.avg(F.col("by_text")[i]) for i in range(n))).first()
    everywhere = F.array(*(F.lit(float(x or 1 / n)) for x in overall))
    for key in ("declared", "suffix", "host", "domain"):
        rows = rows.join(_sums(rows.where(F.col(key).isNotNull()), key, n), key, "left")
    without = lambda key: F.zip_with(F.coalesce(f"{key}_sums", F.col("by_text")), "by_text", lambda a, x: a - x)
    domain = _share(without("domain"), everywhere)
    rows = rows.withColumn("_domain", domain).withColumn("_prior", _share(without("host"), F.col("_domain")))
    score = F.zip_with("by_text", "_prior", lambda a, b: F.log(a) + F.log(b))
    for key in ("declared", "suffix"):
        score = F.zip_with(score, F.zip_with(_share(without(key), everywhere), everywhere, lambda x, p: F.log(x / p)), lambda a, b: a + b)
    rows = rows.withColumn("_score", score).withColumn("_best", F.array_max("_score"))
    total = F.aggregate("_score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_best")))
    called = F.array(*map(F.lit, names))
    name = lambda values: F.element_at(called, F.array_position(values, F.array_max(values)).cast("int"))
    return rows.select(*own, name(F.col("_score")).alias("language"), (1 / total).alias("probability"), name(F.col("by_text")).alias("text_language"))


def sample_likelihoods(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Learn from at most ``sample`` documents with a known ``lang``; one in
    five is held out, by the checksum of its id."""
    kept = docs.where("lang is not null and text is not null").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    chosen = kept.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = kept.join(F.broadcast(chosen), "doc_id").select("lang", F.col("text").cast("binary").alias("text")).dropDuplicates().collect()
    if not rows:
        return ["und"], np.zeros((1, _BUCKETS), np.float32)
    return learn_likelihoods([bytes(r["text"]) for r in rows], [r["lang"] for r in rows])
