"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are cut into runs of bytes. Two GRUs read each run, one from either end,
and label every position with language probabilities; a document's
probabilities are their mean over all its bytes. The network is trained in
numpy by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import LOWER_BYTES, with_text_columns
from lotlens.llm.training import Adam

HIDDEN = 12
RUN = 128
# Runs in one matrix product.
LANES = 2048
# The network learns from about this many runs of each language, whatever the
# size of the table; a document gives up to RUNS_PER_DOC of them.
RUNS_PER_LANGUAGE = 1500
RUNS_PER_DOC = 16
STEPS = 200
UNKNOWN = "und"


def _squash(a: np.ndarray) -> np.ndarray:
    """a / (1 + |a|) in place: like tanh, at a fraction of its cost."""
    size = np.abs(a)
    size += 1
    a /= size
    return a


def _gru(x, w, side, backward, keep=False):
    """Hidden states (time, lane, unit) of one direction for bytes x (time, lane)."""
    (xz, xr, xn), (uz, ur, un) = ([w[kind + gate + side] for gate in "zrn"] for kind in "xu")
    h = np.zeros((x.shape[1], len(un)), un.dtype)
    out = np.empty((len(x), *h.shape), un.dtype)
    tape = []
    for t in range(len(x) - 1, -1, -1) if backward else range(len(x)):
        z = h @ uz
        z += np.take(xz, x[t], axis=0)
        r = h @ ur
        r += np.take(xr, x[t], axis=0)
        for gate in (z, r):
            _squash(gate)
            gate += 1
            gate *= 0.5
        hu = h @ un
        new = r * hu
        new += np.take(xn, x[t], axis=0)
        _squash(new)
        if keep:
            tape.append((t, h, z, r, hu, new))
        h = np.subtract(h, new, out=out[t])
        h *= z
        h += new
    return out, tape


def _gru_back(x, w, side, tape, dout, grads):
    names = [kind + gate + side for kind in "xu" for gate in "zrn"]
    grads |= {k: np.zeros_like(w[k]) for k in names}
    units = dout.shape[2]
    cell = (x[:, :, None].astype(np.intp) * units + np.arange(units)).reshape(len(x), -1)
    dh = np.zeros_like(dout[0])
    for t, h, z, r, hu, new in reversed(tape):
        dh = dh + dout[t]
        # The slope of a / (1 + |a|) is the square of 1 - its size.
        dn = dh * (1 - z) * (1 - np.abs(new)) ** 2
        dz = dh * (h - new) * 0.5 * (1 - np.abs(2 * z - 1)) ** 2
        dr = dn * hu * 0.5 * (1 - np.abs(2 * r - 1)) ** 2
        dh = dh * z
        for gate, da, through in (("z", dz, dz), ("r", dr, dr), ("n", dn, dn * r)):
            grads["u" + gate + side] += h.T @ through
            dh += through @ w["u" + gate + side].T
            grads["x" + gate + side] += np.bincount(cell[t], da.ravel(), 256 * units).reshape(256, units)


class LanguageModel:
    """Weights by name, and the languages that the outputs stand for."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.w = {"o": rng.normal(0, 0.1, (len(languages), 2 * hidden)), "b": np.zeros((len(languages), 1))}
        for name in ("zf", "rf", "nf", "zb", "rb", "nb"):
            self.w |= {"x" + name: rng.normal(0, 0.3, (256, hidden)), "u" + name: rng.normal(0, 0.3, (hidden, hidden))}
        self.w = {k: a.astype(np.float32) for k, a in self.w.items()}

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Language probabilities (language, position) from both directions' states."""
        n = forward.shape[2]
        p = self.w["o"][:, :n] @ forward.reshape(-1, n).T
        p += self.w["o"][:, n:] @ backward.reshape(-1, n).T
        p += self.w["b"]
        p -= p.max(axis=0)
        np.exp(p, out=p)
        p /= p.sum(axis=0)
        return p

    def positions(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities (language, time, lane) of bytes x (time, lane)."""
        return self._label(_gru(x, self.w, "f", False)[0], _gru(x, self.w, "b", True)[0]).reshape(-1, *x.shape)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions, and its gradients. ``y``: language of each lane."""
        forward, tape_f = _gru(x, self.w, "f", False, keep=True)
        backward, tape_b = _gru(x, self.w, "b", True, keep=True)
        p, at, want = self._label(forward, backward), np.arange(x.size), np.tile(y, len(x))
        loss = float(-np.log(p[want, at] + 1e-9).mean())
        p[want, at] -= 1
        p /= x.size
        both = np.concatenate([forward, backward], axis=2)
        grads = {"o": p @ both.reshape(x.size, -1), "b": p.sum(1, keepdims=True)}
        dboth = (p.T @ self.w["o"]).reshape(both.shape)
        n = forward.shape[2]
        _gru_back(x, self.w, "f", tape_f, dboth[:, :, :n], grads)
        _gru_back(x, self.w, "b", tape_b, dboth[:, :, n:], grads)
        return loss, grads

    def fit(self, runs: list[bytes], y: np.ndarray, steps: int = STEPS, lanes: int = 192,
            rate: float = 0.02, seed: int = 0) -> None:
        x = np.stack([_padded(r) for r in runs])
        rng, adam = np.random.default_rng(seed), Adam(self.w, rate)
        for step in range(steps):
            pick = rng.integers(0, len(x), lanes)
            _, grads = self.gradients(np.ascontiguousarray(x[pick].T), y[pick])
            adam.update(grads, rate * min(1, 1.5 * (1 - step / steps)))

    def predict(self, texts: list[bytes | None]) -> tuple[list[str | None], list[float]]:
        """The likeliest language of each text and its mean probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        sizes = np.array([len(t or b"") for t in texts], np.int64)
        n_runs = -(-sizes // RUN)
        data = np.frombuffer(b"".join((t or b"").translate(LOWER_BYTES).ljust(n * RUN)
                                      for t, n in zip(texts, n_runs.tolist())), np.uint8).reshape(-1, RUN)
        owner = np.repeat(np.arange(len(texts)), n_runs)
        used = np.minimum(RUN, sizes[owner] - (np.arange(len(owner)) - (np.cumsum(n_runs) - n_runs)[owner]) * RUN)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(data), LANES):
            p = self.positions(np.ascontiguousarray(data[a:a + LANES].T))
            p *= np.arange(RUN)[:, None] < used[a:a + LANES]
            np.add.at(total, owner[a:a + LANES], p.sum(1).T)
        total /= np.maximum(sizes, 1)[:, None]
        return [self.languages[i] for i in total.argmax(1)], np.clip(total.max(1), 0, 1).tolist()


def _padded(run: bytes) -> np.ndarray:
    return np.frombuffer(run.translate(LOWER_BYTES)[:RUN].ljust(RUN), np.uint8)


def train(docs: DataFrame, steps: int = STEPS) -> LanguageModel:
    """Fit a model on a bounded sample of ``docs`` (doc_id, text, lang).

    Rows without text or lang are left out. Without any row the model knows no
    language and predicts ``und``.
    """
    rows = docs.filter("length(text) > 0 AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([])
    # A frequent language gives one run from some documents, a rare one more from each.
    per_doc = {k: min(RUNS_PER_DOC, max(1, RUNS_PER_LANGUAGE // n)) for k, n in sizes.items()}
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (
        k, min(1.0, RUNS_PER_LANGUAGE / (n * per_doc[k])))])
    times = F.create_map(*[F.lit(v) for k in sizes for v in (k, per_doc[k])])
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1e6
    runs = rows.filter(part < share[F.col("lang")]).select("doc_id", "lang", "text", F.explode(
        F.sequence(F.lit(1), times[F.col("lang")])).alias("k"))
    start = F.pmod(F.xxhash64("doc_id", "k"), F.greatest(F.length("text") - RUN, F.lit(1)).cast("long"))
    picked = runs.select("doc_id", "k", "lang", F.substring("text", start.cast("int") + 1, F.lit(RUN)).cast(
        "binary").alias("run")).collect()
    picked.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.k))
    model = LanguageModel(languages)
    model.fit([bytes(r.run) for r in picked], np.array([languages.index(r["lang"]) for r in picked]), steps)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus lang_pred and score, the mean probability of that language.

    A text that is NULL or has no letter gets ``und`` and score 0.
    """
    found = with_text_columns(docs, model.predict, "lang_pred string, score double")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(letters, F.col("score")).otherwise(0.0)})
