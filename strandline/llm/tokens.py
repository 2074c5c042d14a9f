"""Token ids and token counts of whole texts.

White space always parts tokens for the tokenizers used here, so a text's ids
are those of its space-delimited words, one after the other. Each distinct word
is encoded once by the tokenizer library and then looked up by hash.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.words import NOT_SPACE, blocks, find_words, hash_spans, per_text

# Words that a worker remembers; when there are more, it starts afresh.
CACHED_WORDS = 1_000_000


def load_tokenizer(text: str):
    """The tokenizer whose JSON definition is ``text``, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, cuts between texts and hashes of the words to encode.

    To have fewer distinct words, a full stop or comma after an ASCII letter is
    a word of its own, as tokenizers part letters from marks anyway, and A-Z
    count as a-z, unless a special token's string could be among the texts.
    """
    starts, ends, counts = find_words(data, cuts, NOT_SPACE)
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)] | 0x20
    mark = np.flatnonzero(((last == 0x2C) | (last == 0x2E)) & (before >= 0x61) & (before <= 0x7A) & (ends - starts > 1))
    parts = ends[mark] - 1
    starts, ends = np.insert(starts, mark + 1, parts), np.insert(ends, mark, parts)
    return starts, ends, np.searchsorted(starts, cuts), hash_spans(data, starts, ends, fold=b"<|" not in data.tobytes())


class WordCache:
    """Ids (or only their numbers) of words seen by a worker, by hash."""

    def __init__(self, definition: str, ids: bool, most: int = CACHED_WORDS):
        self.tokenizer, self.ids, self.most = load_tokenizer(definition), ids, most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.sizes = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Row of each word in the cache, after adding those not yet there."""
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(words) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, words)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != words) if len(self.keys) else np.arange(len(words))
        if len(new):
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            sizes = np.array([len(x) for x in encoded], np.int32)
            if self.ids:
                self.starts = np.insert(self.starts, at[new], len(self.flat) + np.cumsum(sizes) - sizes)
                self.flat = np.concatenate([self.flat, *(np.array(x.ids, np.uint32) for x in encoded)])
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.keys = np.insert(self.keys, at[new], words[new])
            at = np.searchsorted(self.keys, words)
        return at[which]


    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the cuts between them."""
        starts, ends, counts, hashes = token_words(data, cuts)
        word = self.look_up(data, starts, ends, hashes)
        sizes = self.sizes[word].astype(np.int64)
        until = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.repeat(self.starts[word] - until[:-1], sizes) + np.arange(until[-1])], until[counts]


_CACHES: dict[tuple[int, bool], WordCache] = {}


def worker_cache(definition: str, ids: bool) -> WordCache:
    """The cache that this worker keeps from task to task."""
    key = (hash(definition), ids)
    if key not in _CACHES:
        _CACHES[key] = WordCache(definition, ids)
    return _CACHES[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def frequent_lengths(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of the tokenizer's own whole words.

    A vocabulary holds the words that were most frequent in the text it was
    made from, so this table answers most look-ups in ordinary prose. Its size
    is bounded by the vocabulary; nothing is counted in the corpus first.
    """
    tokenizer = load_tokenizer(definition)
    end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    words = [w[: len(w) - len(end)] for w in tokenizer.get_vocab(with_added_tokens=False) if w.endswith(end) and w.isascii()]
    words = sorted({w for w in words if w and not any(c.isspace() for c in w)})
    sizes = np.array([len(x) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)], np.uint8)
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    hashes = hash_spans(data, ends - np.array([len(w) for w in words], np.int64), ends)
    order = np.argsort(hashes)
    return hashes[order], sizes[order]


def _count(definition, frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(definition.value, False)
        known, sizes = frequent.value
        for rows, data, cuts in blocks(batches, "_text"):
            starts, ends, counts, hashes = token_words(data, cuts)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            tokens = np.where(known[at] == hashes, sizes[at], 0).astype(np.int64)
            rest = np.flatnonzero(known[at] != hashes)
            found = cache.look_up(data, starts[rest], ends[rest], hashes[rest])
            tokens[rest] = cache.sizes[found]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(cuts)), pa.array(per_text(tokens, counts))], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text, without added special tokens.

    Two tiers answer without any shuffle: a broadcast table with the lengths of
    frequent words, then the worker's cache, which encodes what it hasn't seen.
    ``tokenizer`` is the path of a tokenizer's JSON file.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit. A null text is
    empty and has no tokens; repeated ids give a row each; other columns are
    ignored.
    """
    sc = docs.sparkSession.sparkContext
    definition = read_definition(tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    counted = texts.mapInArrow(_count(sc.broadcast(definition), sc.broadcast(frequent_lengths(definition))), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
