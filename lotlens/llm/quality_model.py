"""Quality classifier: attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, a gated attention
weighs the passages of a document, and the weighted mean is scored. Only
documents have labels; which passages matter is learned from them.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import with_text_columns
from lotlens.llm.training import Adam, sigmoid

PASSAGE = 1024
HIDDEN = 16
# Training takes about this many labelled documents, whatever the size of the
# table, and at most this many evenly spaced passages of each.
TRAIN_DOCS = 4000
TRAIN_PASSAGES = 32
STEPS = 800
BATCH = 512


def _classes() -> np.ndarray:
    """Byte classes: each ASCII punctuation mark, and letters, capitals, digits, others by kind."""
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table = np.zeros(256, np.intp)
    for i, b in enumerate(marks):
        table[b] = i + 7
    for kind, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                    "0123456789", " \t", "\n\r\v\f"), 1):
        table[[ord(c) for c in members]] = kind
    table[128:] = 6
    return table


CLASS = _classes()
N_CLASSES = int(CLASS.max()) + 1
N_FEATURES = N_CLASSES + 3


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(passages, features) and the number of passages of each text.

    A text is cut into equal passages of at most PASSAGE bytes; an empty one
    is a single empty passage. Features are the shares of byte classes, how
    well the passage compresses (repetition), its mean word length and size.
    """
    texts = [t or b"" for t in texts]
    counts = np.array([max(1, -(-len(t) // PASSAGE)) for t in texts], np.intp)
    cuts = [np.arange(n + 1) * len(t) // n for t, n in zip(texts, counts.tolist())]
    sizes = np.concatenate([np.diff(c) for c in cuts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    cell = np.repeat(np.arange(len(sizes)) * N_CLASSES, sizes)
    cell += CLASS[data]
    x = np.empty((len(sizes), N_FEATURES), np.float32)
    shares = np.bincount(cell, minlength=len(sizes) * N_CLASSES).reshape(-1, N_CLASSES)
    held = np.maximum(sizes, 1)
    x[:, :N_CLASSES] = np.sqrt(shares / held[:, None])
    packed = [len(zlib.compress(t[a:b], 1)) for t, c in zip(texts, cuts) for a, b in zip(c, c[1:])]
    x[:, N_CLASSES] = np.minimum(2, np.array(packed) / held)
    x[:, N_CLASSES + 1] = np.minimum(4, held / (1 + shares[:, 4] + shares[:, 5]) / 10)
    x[:, N_CLASSES + 2] = np.log1p(sizes) / 8
    return x, counts


class BagModel:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = {"e": rng.normal(0, 0.3, (N_FEATURES, HIDDEN)), "f": np.zeros(HIDDEN),
                  "v": rng.normal(0, 0.3, (HIDDEN, HIDDEN)), "u": rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
                  "a": np.zeros(HIDDEN), "c": np.zeros(HIDDEN), "d": np.zeros(1)}

    def forward(self, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each document, and what the gradients need."""
        w = self.w
        starts = np.cumsum(counts) - counts
        h = np.tanh(x @ w["e"] + w["f"])
        t, g = np.tanh(h @ w["v"]), sigmoid(h @ w["u"])
        s = (t * g) @ w["a"]
        s = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), counts))
        s /= np.repeat(np.add.reduceat(s, starts), counts)
        z = np.add.reduceat(s[:, None] * h, starts)
        return sigmoid(z @ w["c"] + w["d"]), (starts, h, t, g, s, z)

    def gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        w = self.w
        p, (starts, h, t, g, s, z) = self.forward(x, counts)
        loss = -float(np.mean(y * np.log(p + 1e-9) + (1 - y) * np.log(1 - p + 1e-9)))
        do = (p - y) / len(y)
        dz = np.repeat(do[:, None] * w["c"], counts, axis=0)
        ds = (dz * h).sum(1)
        ds = s * (ds - np.repeat(np.add.reduceat(s * ds, starts), counts))
        dt, dg = ds[:, None] * w["a"] * g * (1 - t * t), ds[:, None] * w["a"] * t * g * (1 - g)
        dh = (s[:, None] * dz + dt @ w["v"].T + dg @ w["u"].T) * (1 - h * h)
        return loss, {"e": x.T @ dh, "f": dh.sum(0), "v": h.T @ dt, "u": h.T @ dg,
                      "a": (t * g).T @ ds, "c": z.T @ do, "d": do.sum(keepdims=True)}

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> None:
        adam = Adam(self.w, rate)
        starts = np.cumsum(counts) - counts
        rng = np.random.default_rng(0)
        for step in range(steps):
            part = rng.permutation(len(y))[:BATCH]
            n = counts[part]
            rows = np.repeat(starts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            adam.update(self.gradients(x[rows], n, y[part])[1], rate * (1 - step / steps))

    def predict(self, texts: list[bytes | None]) -> list[np.ndarray]:
        return [self.forward(*encode(texts))[0]]


def train(docs: DataFrame) -> BagModel:
    """Fit a model on a bounded sample of ``docs`` (doc_id, text, quality).

    Rows without a label are left out, and a NULL text is an empty one. With
    no labelled rows every document scores one half.
    """
    rows = docs.filter("quality IS NOT NULL")
    n = rows.count()
    model = BagModel()
    if not n:
        return model
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    picked = rows.filter(part < int(1e6 * min(1, TRAIN_DOCS / n))).select("doc_id", "text", "quality")

    def passages(texts):
        x, counts = encode(texts)
        bags = np.split(x, np.cumsum(counts)[:-1])
        return [[b[np.arange(min(len(b), TRAIN_PASSAGES)) * len(b) // min(len(b), TRAIN_PASSAGES)].tobytes()
                 for b in bags]]

    sample = with_text_columns(picked, passages, "bag binary").select("doc_id", "quality", "bag").collect()
    if not sample:
        return model
    sample.sort(key=lambda r: (r.doc_id is None, r.doc_id))
    bags = [np.frombuffer(r.bag, np.float32).reshape(-1, N_FEATURES) for r in sample]
    model.fit(np.concatenate(bags).astype(float), np.array([len(b) for b in bags]),
              np.array([float(r.quality) for r in sample]))
    return model


def score(docs: DataFrame, model: BagModel) -> DataFrame:
    """``docs`` plus ``score``, the chance of good quality; empty texts get one too."""
    return with_text_columns(docs, model.predict, "score double")
