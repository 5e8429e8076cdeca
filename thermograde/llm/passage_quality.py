"""Text quality learned from labelled documents, by attention over a document's passages.

A label belongs to a whole document, though often only some of its passages
show why it was given. Every passage is encoded, a gated attention says how
much each one counts, and the weighted mean of their codes gives the score:

    h = relu(x E + e)                       code of a passage
    a = softmax(w . (tanh(h V) * sigmoid(h U)))   its weight in the document
    score = sigmoid(c . sum(a h) + b)

A passage is described by which kinds of characters follow one another and
by how often words repeat in it, so the language doesn't matter much.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import text_of

PASSAGE = 512  # bytes
KINDS = 16
WIDTH = KINDS**2 + 3  # pairs of kinds; words, those with an equal one in the passage, those equal to the one before
# Kinds of bytes; bytes of other letters and signs than ASCII ones are one kind, and so are all unlisted ones.
LISTED = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",", "!?", "'\"-", "()",
          "|/\\", "#$%&*@", "<>=+_~^`{}[]", ":;"]
KIND = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(LISTED, 1):
    KIND[list(_characters.encode())] = _kind
KIND[128:] = KINDS - 1


def encode(text: bytes, portion: int = PASSAGE << 11) -> np.ndarray:
    """One row per passage: how often each kind of character follows each other one, and how words repeat.

    An empty text has one passage of zeros. Long texts are read in portions.
    """
    repeats = []
    for at in range(0, max(1, len(text)), PASSAGE):
        words = text[at : at + PASSAGE].split()
        repeats.append((len(words), len(words) - len(set(words)), sum(map(eq, words, words[1:]))))
    rows = []
    for at in range(0, max(1, len(text)), portion):
        part = text[at : at + portion + 1]
        kinds = KIND[np.frombuffer(part, np.uint8)]
        pairs = kinds[:-1].astype(np.int64) * KINDS + kinds[1:]
        count = max(1, -(-min(len(part), portion) // PASSAGE))
        pairs += np.arange(len(pairs)) // PASSAGE * KINDS**2
        rows.append(np.bincount(pairs, minlength=count * KINDS**2).reshape(count, -1).astype(np.uint16))
    return np.hstack([np.concatenate(rows), np.array(repeats, np.uint16)])


def _features(counts: np.ndarray) -> np.ndarray:
    """Counts as square roots of shares."""
    pairs, words, repeats = np.split(counts.astype(np.float32), [KINDS**2, KINDS**2 + 1], axis=1)
    pairs /= np.maximum(1, pairs.sum(axis=1, keepdims=True))
    return np.sqrt(np.hstack([pairs, np.minimum(1, words), repeats / np.maximum(1, words)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageModel:
    """Gated attention over passages; scores 0.5 before it is fitted."""

    def __init__(self, width: int = 32, seed: int = 7):
        draw = np.random.default_rng(seed)
        start = lambda rows, columns: (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)
        self.weights = {
            "E": start(WIDTH, width) * 4, "e": np.zeros(width, np.float32),
            "V": start(width, width), "U": start(width, width), "w": np.zeros(width, np.float32),
            "c": np.zeros(width, np.float32), "b": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, firsts: np.ndarray):
        """Scores of documents whose passages begin at ``firsts``, and what the gradient needs."""
        m = self.weights
        h = np.maximum(0, x @ m["E"] + m["e"])
        t, g = np.tanh(h @ m["V"]), _sigmoid(h @ m["U"])
        raw = (t * g) @ m["w"]
        sizes = np.diff(np.append(firsts, len(x)))
        a = np.exp(raw - np.repeat(np.maximum.reduceat(raw, firsts), sizes))
        a /= np.repeat(np.add.reduceat(a, firsts), sizes)
        z = np.add.reduceat(a[:, None] * h, firsts)
        return _sigmoid(z @ m["c"] + m["b"]), (h, t, g, a, z, sizes)

    def score(self, passages: list[np.ndarray]) -> np.ndarray:
        """The chance of label 1 of every document, given the passages of each."""
        firsts = np.cumsum([0, *map(len, passages[:-1])])
        return self._forward(_features(np.concatenate(passages)), firsts)[0]

    def _gradient(self, x: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        m = self.weights
        scores, (h, t, g, a, z, sizes) = self._forward(x, firsts)
        miss = ((scores - labels) / len(labels)).astype(np.float32)
        dz = np.repeat(miss, sizes)[:, None] * m["c"]
        da = (dz * h).sum(axis=1)
        draw = a * (da - np.repeat(np.add.reduceat(a * da, firsts), sizes))
        dt, dg = draw[:, None] * m["w"] * g * (1 - t * t), draw[:, None] * m["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ m["V"].T + dg @ m["U"].T) * (h > 0)
        return {
            "E": x.T @ dh, "e": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ draw,
            "c": z.T @ miss, "b": miss.sum(keepdims=True),
        }

    def fit(self, passages: list[np.ndarray], labels: np.ndarray, batch: int = 64, rate: float = 3e-3) -> None:
        """Learn from labelled documents by Adam's method: 30 times from each, and in 1,500 steps at least."""
        draw = np.random.default_rng(1)
        x = [_features(p) for p in passages]
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        batches = -(-len(x) // batch)
        epochs, step = max(30, -(-1500 // batches)), 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for at in range(0, len(x), batch):
                chosen = order[at : at + batch]
                firsts = np.cumsum([0, *(len(x[i]) for i in chosen[:-1])])
                step += 1
                for name, slope in self._gradient(np.concatenate([x[i] for i in chosen]), firsts, labels[chosen]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    size = rate * (1 - step / (epochs * batches + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[name] -= size * mean / (np.sqrt(square) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8192) -> PassageModel:
    """Fit a model to documents with a label: ``doc_id`` and ``quality``, 0 or 1.

    At most ``sample`` labelled ids are used, chosen by a hash of the id, so
    their passages fit the driver's memory. Labels that are null or differ
    for one id are left out. Without any label all scores are 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")).dropna().groupBy("doc_id")
    agreed = known.agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([encode(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), codes], ["doc_id", "label", "codes"])

    rows = texts.mapInArrow(run, "doc_id long, label double, codes binary").toArrow().sort_by("doc_id")
    model = PassageModel()
    if rows.num_rows:
        passages = [np.frombuffer(codes.as_py(), np.uint16).reshape(-1, WIDTH) for codes in rows.column("codes")]
        model.fit(passages, rows.column("label").to_numpy())
    return model


def score_quality(docs: DataFrame, model: PassageModel) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, of every whole text.

    Only the text has a say in the score. Null texts count as empty and get
    the score of a text without passages, repeated rows give equal results,
    other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                scores = model.score([encode(text.as_py()) for text in part.column("text")])
                yield pa.record_batch([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")
