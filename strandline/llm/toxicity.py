"""Toxicity scores from a small recurrent network, trained in numpy.

Each word is described by what its own hash and its character sequences say
about toxicity in the labelled sample. A bidirectional gated recurrent network
reads windows of words, attention pools its states, and the pooled state gives
the window's score. Windows overlap by half and cover the whole text; the text
is as toxic as its worst window.

Only a passage of a toxic document is toxic, so the network learns from the
window with the strongest evidence in each document, and a random one of each
clean document. The evidence for a training document comes from the other half
of the sample, else the network would trust words that are merely rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.repeats import _hashes
from strandline.llm.words import ALPHANUMERIC, BLOCK_BYTES, blocks, find_words, hash_spans, text_bytes

# Labelled rows that training reads at most.
SAMPLE = 6000
WINDOW = 64
STRIDE = 32
CHARACTERS = 6
_BUCKETS = 1 << 18
_PART = 1 << 20
_STATES = 8
_EPOCHS = 12
# Evidence from so many texts counts half.
_DOUBT = 4


@dataclass
class Evidence:
    """Log odds of toxicity by hashed word and by hashed character sequence."""

    words: np.ndarray
    characters: np.ndarray


def _codes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts between texts, buckets of the words, buckets of the character
    sequences from each byte, and the words' starts and ends."""
    starts, ends, counts = find_words(data, cuts, ALPHANUMERIC)
    low = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    size = np.uint64(_BUCKETS)
    return counts, (hash_spans(low, starts, ends) % size).astype(np.int64), (_hashes(low, CHARACTERS) % size).astype(np.int64), starts, ends


def _features(codes: tuple, evidence: Evidence) -> np.ndarray:
    """Per word: its own evidence, the strongest and the mean of its characters."""
    _, words, characters, starts, ends = codes
    out = np.zeros((len(words), 3), np.float32)
    out[:, 0] = evidence.words[words]
    long = np.flatnonzero(ends - starts >= CHARACTERS)
    if len(long):
        values = np.append(evidence.characters[characters], np.float32(0))
        spans = np.stack([starts[long], ends[long] - CHARACTERS + 1], 1).ravel()
        out[long, 1] = np.maximum.reduceat(values, spans)[::2]
        out[long, 2] = np.add.reduceat(values, spans)[::2] / (ends[long] - starts[long] - CHARACTERS + 1)
    return out


def _seen(codes: tuple, kind: np.ndarray) -> np.ndarray:
    """How many texts of each kind (0 to 3) hold each word and each character
    sequence: an array by input, kind and bucket."""
    counts, words, characters, starts, ends = codes
    inside = np.flatnonzero(ends - starts >= CHARACTERS)
    n = ends[inside] - starts[inside] - CHARACTERS + 1
    at = np.arange(n.sum()) + np.repeat(starts[inside] - (np.cumsum(n) - n), n)
    of_word = np.repeat(np.arange(len(kind)), np.diff(counts))
    out = []
    for bucket, text in ((words, of_word), (characters[at], np.repeat(of_word[inside], n))):
        pairs = np.unique(text * _BUCKETS + bucket)
        out.append(np.bincount(kind[pairs // _BUCKETS] * _BUCKETS + pairs % _BUCKETS, minlength=4 * _BUCKETS).reshape(4, _BUCKETS))
    return np.stack(out)


def _weigh(clean: np.ndarray, toxic: np.ndarray, rate: float) -> Evidence:
    """How much a word or sequence raises the odds above the toxic ``rate``;
    what few texts have is drawn to no evidence."""
    share = (toxic + _DOUBT * rate) / (clean + toxic + _DOUBT)
    return Evidence(*(np.log(share / (1 - share)) - np.log(rate / (1 - rate))).astype(np.float32))


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of all windows; each text has one."""
    sizes = np.diff(counts)
    n = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(sizes)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return counts[:-1][text] + start, np.minimum(WINDOW, sizes[text] - start), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, attention and a
    linear output. Arrays are (time, window, value)."""

    def __init__(self, inputs: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        k = _STATES
        self.weights = {}
        for d in "fb":
            self.weights |= {f"W{d}": rng.normal(0, 0.3, (inputs, 3 * k)), f"U{d}": rng.normal(0, 0.3, (k, 3 * k)), f"c{d}": np.zeros(3 * k)}
        self.weights |= {"attend": rng.normal(0, 0.3, 2 * k), "out": rng.normal(0, 0.3, 2 * k), "bias": np.zeros(1)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, x: np.ndarray, real: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        k, (w, u, c) = _STATES, (self.weights[n + d] for n in "WUc")
        h = np.zeros((x.shape[1], k), np.float32)
        out = np.zeros((*x.shape[:2], k), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            a, b = x[t] @ w + c, h @ u
            gates = _sigmoid(a[:, : 2 * k] + b[:, : 2 * k])
            z, r = gates[:, :k], gates[:, k:]
            new = np.tanh(a[:, 2 * k :] + r * b[:, 2 * k :])
            after = np.where(real[t][:, None], (1 - z) * new + z * h, h)
            if keep is not None:
                keep.append((t, h, z, r, new, b[:, 2 * k :]))
            h = out[t] = after
        return out

    def score(self, x: np.ndarray, real: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Log odds of each window."""
        steps = {"f": [], "b": []} if kept is not None else {"f": None, "b": None}
        h = np.concatenate([self._read(x, real, d, steps[d]) for d in "fb"], 2)
        a = np.where(real, h @ self.weights["attend"], -30)
        a = np.exp(a - a.max(0))
        a = a * real / np.maximum((a * real).sum(0), 1e-9)
        pooled = (a[:, :, None] * h).sum(0)
        if kept is not None:
            kept |= {"steps": steps, "h": h, "a": a, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean weighted log loss."""
        kept: dict = {}
        error = (_sigmoid(self.score(x, real, kept)) - label) * weight / len(label)
        h, a, pooled, k = kept["h"], kept["a"], kept["pooled"], _STATES
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        to_a = (h * to_pooled).sum(2)
        to_logit = a * (to_a - (a * to_a).sum(0))
        grads["attend"] = np.einsum("tb,tbk->k", to_logit, h)
        to_h = a[:, :, None] * to_pooled + to_logit[:, :, None] * self.weights["attend"]
        for i, d in enumerate("fb"):
            w, u = self.weights["W" + d], self.weights["U" + d]
            gw, gu, gc = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * k, np.float32)
            back = np.zeros((x.shape[1], k), np.float32)
            for t, before, z, r, new, inner in reversed(kept["steps"][d]):
                g = back + to_h[t][:, i * k : (i + 1) * k]
                live = g * real[t][:, None]
                to_new = live * (1 - z) * (1 - new**2)
                to_z = live * (before - new) * z * (1 - z)
                to_r = to_new * inner * r * (1 - r)
                at_input = np.concatenate([to_z, to_r, to_new], 1)
                at_state = np.concatenate([to_z, to_r, to_new * r], 1)
                gw += x[t].T @ at_input
                gu += before.T @ at_state
                gc += at_input.sum(0)
                back = (g - live) + live * z + at_state @ u.T
            grads |= {"W" + d: gw, "U" + d: gu, "c" + d: gc}
        return grads

    def train(self, x: np.ndarray, real: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int = _EPOCHS, batch: int = 128) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(11)
        first = {n: np.zeros_like(w) for n, w in self.weights.items()}
        second = {n: np.zeros_like(w) for n, w in self.weights.items()}
        step = 0
        for _ in range(max(epochs, -(-400 * batch // len(label)))):  # a small sample is read more often
            order = rng.permutation(len(label))
            for i in range(0, len(order), batch):
                step, some = step + 1, order[i : i + batch]
                for n, g in self.gradients(x[:, some], real[:, some], label[some], weight[some]).items():
                    first[n] = 0.9 * first[n] + 0.1 * g
                    second[n] = 0.999 * second[n] + 0.001 * g * g
                    self.weights[n] -= (0.01 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _steps(features: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    time = np.arange(WINDOW)[:, None]
    real = time < size
    padded = np.concatenate([features, np.zeros((1, features.shape[1]), np.float32)])
    return padded[np.where(real, start + time, len(features))], real


@dataclass
class Model:
    evidence: Evidence
    network: Network
    shift: float

    def scores(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Toxicity of each text, from 0 to 1."""
        codes = _codes(data, cuts)
        return _sigmoid(_worst(self.network, _features(codes, self.evidence), codes[0]) - self.shift)


def _worst(network: Network, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    start, size, text = _windows(counts)
    odds = np.concatenate([network.score(*_steps(features, start[i : i + 4096], size[i : i + 4096])) for i in range(0, len(start), 4096)])
    return np.maximum.reduceat(odds, np.searchsorted(text, np.arange(len(counts) - 1))).astype(np.float64)


def train(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Fit a model to labelled texts, which are read in parts to save memory."""
    size = np.cumsum([len(t) for t in texts]) // _PART
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
    parts = list(zip(cuts[:-1], cuts[1:]))
    read = lambda a, b: _codes(*text_bytes(pa.array(texts[a:b], pa.binary())))
    fold = np.arange(len(toxic)) % 2
    seen = sum(_seen(read(a, b), 2 * fold[a:b] + toxic[a:b]) for a, b in parts)
    rate = float(toxic.mean())
    others = [_weigh(seen[:, 2], seen[:, 3], rate), _weigh(seen[:, 0], seen[:, 1], rate)]
    features, counts = [], [np.zeros(1, np.int64)]
    for a, b in parts:
        codes = read(a, b)
        second = np.repeat(fold[a:b] == 1, np.diff(codes[0]))[:, None]
        features.append(np.where(second, _features(codes, others[1]), _features(codes, others[0])))
        counts.append(codes[0][1:] + counts[-1][-1])
    features, counts = np.concatenate(features), np.concatenate(counts)
    start, size, text = _windows(counts)
    strength = np.append(0, np.cumsum(np.maximum(features, 0).max(1) ** 2))
    strength = strength[start + size] - strength[start]
    order = np.lexsort((strength, text))
    best = order[np.searchsorted(text, np.arange(1, len(toxic) + 1)) - 1]
    clean = np.flatnonzero(toxic[text] == 0)
    extra = np.random.default_rng(3).choice(clean, min(len(clean), len(toxic))) if len(clean) else clean
    chosen = np.concatenate([best, extra])
    label = toxic[text[chosen]].astype(np.float32)
    weight = np.where(label == 1, min(4.0, len(label) / max(1.0, 2 * label.sum())), 1).astype(np.float32)
    network = Network(features.shape[1])
    network.train(*_steps(features, start[chosen], size[chosen]), label, weight)
    # 0.5 is put where it parts the sample best.
    odds = _worst(network, features, counts)
    order = np.argsort(-odds)
    wrong = (toxic == 1).sum() - np.cumsum(np.where(toxic[order] == 1, 1, -1))
    ties = np.flatnonzero(wrong == wrong.min())
    i = int(ties[len(ties) // 2])
    return Model(_weigh(seen[:, 0] + seen[:, 2], seen[:, 1] + seen[:, 3], rate), network, float(odds[order[i : i + 2]].mean()))


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, cuts in blocks(batches, "_text", BLOCK_BYTES // 4):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.value.scores(data, cuts), pa.float64())], ["doc_id", "score"])

    return run


def held_out(doc_id):
    """One document in five is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Train on at most ``sample`` labelled documents that aren't held out and
    score all.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Rows without a label or text aren't trained on; without both kinds of label,
    all scores are 0. A null or empty text gets the score of a text without
    evidence; repeated ids give a row each; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("_text"))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = texts.where("_text is not null").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        scored = texts.select("doc_id", F.lit(0.0).alias("score"))
    else:
        model = docs.sparkSession.sparkContext.broadcast(train([bytes(r["_text"]) for r in rows], toxic))
        scored = texts.mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
