"""Personal data in texts: written patterns, and a trained labeller for other spellings.

Patterns find e-mail and IP addresses, card and phone numbers in their usual
form. A bidirectional LSTM over characters with CRF transitions, trained in
numpy, also finds them in unusual forms: a phone number without its plus sign,
dots in a card number, spaces around an at sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.common import with_text_columns
from lotlens.llm.training import Adam, sigmoid

KINDS = ("email", "ip", "card", "phone")
# Labels: 0 outside, then the first and the further characters of each kind.
LABELS = 1 + 2 * len(KINDS)

# Windows start at every multiple of STEP, so that each place lies in two.
WINDOW, STEP = 96, 48
HIDDEN = 16
# Windows in one matrix product.
LANES = 1024
# The labeller learns from at most about this many documents with personal data.
LABELLED_DOCS = 1500
STEPS = 300

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: what fails at its start fails there too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CLUE = re.compile("[0-9@]")

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_ip(parts: list[str]) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = free + len(text[free:sign].rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else sign + 1
        sign = text.find("@", free)


def written(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and place. Takes time in proportion to the text."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if _is_ip(m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def plausible(kind: int, text: str) -> bool:
    """Whether a labelled span can be what its label says."""
    digits = _digits(text)
    if kind == 0:
        name, _, domain = text.partition("@")
        return bool(name.strip()) and "." in domain.strip(" .") and text.count("@") == 1
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and _is_ip(parts)
    return _is_card(text) if kind == 2 else 9 <= len(digits) <= 15


def codes(text: str) -> np.ndarray:
    """Characters as numbers: ASCII as it is, 128 for other letters, 129 for anything else."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    out = np.minimum(points, 129).astype(np.intp)
    for i in np.flatnonzero(points > 127).tolist():
        out[i] = 128 if text[i].isalpha() else 129
    return out


def _lstm(x, w, side, keep=False):
    """Hidden states (time, lane, unit) for characters x (time, lane), in the order given."""
    inputs, inner, bias = w["x" + side], w["h" + side], w["g" + side]
    n = inner.shape[0]
    h = c = np.zeros((x.shape[1], n), inner.dtype)
    out, tape = np.empty((len(x), *h.shape), inner.dtype), []
    for t in range(len(x)):
        a = inputs[x[t]] + h @ inner + bias
        gates = sigmoid(a[:, :3 * n])
        new = np.tanh(a[:, 3 * n:])
        before = c
        c = gates[:, n:2 * n] * c + gates[:, :n] * new
        squashed = np.tanh(c)
        if keep:
            tape.append((h, before, gates, new, squashed))
        h = out[t] = gates[:, 2 * n:] * squashed
    return out, tape


def _lstm_back(x, w, side, tape, dout, grads):
    inner = w["h" + side]
    n = inner.shape[0]
    dh = dc = np.zeros_like(dout[0])
    da = np.empty((*x.shape, 4 * n), inner.dtype)
    for t in range(len(x) - 1, -1, -1):
        _, before, gates, new, squashed = tape[t]
        i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        np.concatenate([dc * new, dc * before, dh * squashed], axis=1, out=da[t, :, :3 * n])
        da[t, :, :3 * n] *= gates * (1 - gates)
        da[t, :, 3 * n:] = dc * i * (1 - new ** 2)
        dh, dc = da[t] @ inner.T, dc * f
    da = da.reshape(-1, 4 * n)
    one = np.zeros((x.size, len(w["x" + side])), inner.dtype)
    one[np.arange(x.size), x.ravel()] = 1
    grads |= {"x" + side: one.T @ da, "h" + side: np.concatenate([h for h, *_ in tape]).T @ da, "g" + side: da.sum(0)}


def _allowed() -> np.ndarray:
    """0 where a label may follow another, a large negative number elsewhere."""
    moves = np.zeros((LABELS, LABELS))
    for inside in range(2, LABELS, 2):
        moves[[i for i in range(LABELS) if i not in (inside - 1, inside)], inside] = -1e4
    return moves.astype(np.float32)


class Labeller:
    """Labels characters as parts of personal data."""

    def __init__(self, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.trained = False
        self.rules = _allowed()
        self.w = {"o": rng.normal(0, 0.1, (2 * hidden, LABELS)), "b": np.zeros(LABELS), "m": np.zeros((LABELS, LABELS))}
        for side in "fb":
            self.w |= {"x" + side: rng.normal(0, 0.3, (130, 4 * hidden)),
                       "h" + side: rng.normal(0, 0.2, (hidden, 4 * hidden)), "g" + side: np.zeros(4 * hidden)}
        self.w = {k: a.astype(np.float32) for k, a in self.w.items()}

    def _scores(self, x, keep=False):
        forward, tape_f = _lstm(x, self.w, "f", keep)
        backward, tape_b = _lstm(x[::-1], self.w, "b", keep)
        both = np.concatenate([forward, backward[::-1]], axis=2)
        return both @ self.w["o"] + self.w["b"], both, tape_f, tape_b

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of labels y (time, lane) for characters x, and its gradients."""
        scores, both, tape_f, tape_b = self._scores(x, keep=True)
        moves, lanes = self.w["m"] + self.rules, np.arange(x.shape[1])
        # Forward and backward sums over all label sequences, scaled to 1 at every character.
        step, top = np.exp(moves), scores.max(2, keepdims=True)
        own = np.exp(scores - top)
        ahead, behind, scale = np.empty_like(own), np.ones_like(own), np.empty_like(top)
        for t in range(len(x)):
            now = ahead[t - 1] @ step * own[t] if t else own[0]
            scale[t] = now.sum(1, keepdims=True)
            np.divide(now, scale[t], out=ahead[t])
        for t in range(len(x) - 1, 0, -1):
            behind[t - 1] = (own[t] * behind[t] / scale[t]) @ step.T
        total = (np.log(scale) + top).sum()
        path = np.take_along_axis(scores, y[:, :, None], 2).sum() + moves[y[:-1], y[1:]].sum()
        labels = len(step)
        dmoves = ahead[:-1].reshape(-1, labels).T @ (own * behind / scale)[1:].reshape(-1, labels) * step
        np.add.at(dmoves, (y[:-1], y[1:]), -1)
        dscores = ahead * behind
        dscores[np.arange(len(x))[:, None], lanes, y] -= 1
        dscores /= x.size
        grads = {"m": dmoves / x.size, "o": np.tensordot(both, dscores, ((0, 1), (0, 1))), "b": dscores.sum((0, 1))}
        dboth, n = dscores @ self.w["o"].T, both.shape[2] // 2
        _lstm_back(x, self.w, "f", tape_f, dboth[:, :, :n], grads)
        _lstm_back(x[::-1], self.w, "b", tape_b, dboth[::-1, :, n:], grads)
        return float((total - path) / x.size), grads

    def fit(self, labelled: list[tuple[str, list[Span]]], steps: int = STEPS, lanes: int = 64, rate: float = 0.02,
            seed: int = 0) -> None:
        """Learn from texts and their spans, by windows around random places and around all spans."""
        if not any(spans for _, spans in labelled):
            return
        rng = np.random.default_rng(seed)
        xs, ys = [], []
        for text, spans in labelled:
            x, y = codes(text), np.zeros(len(text), np.intp)
            for kind, start, end in spans:
                y[start:end] = 2 * kind + 2
                y[start] -= 1
            for at in [rng.integers(0, len(text) + 1), *[(a + b) // 2 for _, a, b in spans]]:
                start = max(0, at - int(rng.integers(10, WINDOW - 10)))
                xs.append(np.pad(x[start:start + WINDOW], (0, max(0, start + WINDOW - len(x)))))
                ys.append(np.pad(y[start:start + WINDOW], (0, max(0, start + WINDOW - len(x)))))
        x, y, adam = np.stack(xs, 1), np.stack(ys, 1), Adam(self.w, rate)
        for step in range(steps):
            pick = rng.integers(0, x.shape[1], lanes)
            adam.update(self.gradients(x[:, pick], y[:, pick])[1], rate * min(1, 1.5 * (1 - step / steps)))
        self.trained = True

    def labels(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest labels (time, lane) of characters x, and each one's lead over 'outside'."""
        scores = self._scores(x)[0]
        moves = self.w["m"] + self.rules
        best, back = scores[0], []
        for s in scores[1:]:
            ways = best[:, :, None] + moves
            back.append(ways.argmax(1))
            best = ways.max(1) + s
        lanes, path = np.arange(x.shape[1]), [best.argmax(1)]
        for step in reversed(back):
            path.append(step[lanes, path[-1]])
        path = np.stack(path[::-1])
        return path, np.take_along_axis(scores, path[:, :, None], 2)[:, :, 0] - scores[:, :, 0]


def _spans_of(labels: list[int]) -> Iterator[Span]:
    start = 0
    for i, label in enumerate([*labels[1:], 0], 1):
        if labels[start] and not (label and label % 2 == 0):
            yield (labels[start] - 1) // 2, start, i
            start = i
        elif not labels[start]:
            start = i


def reconcile(spans: Iterable[tuple[float, int, int, int]], taken: list[Span]) -> list[Span]:
    """The spans of a text that together lead most, none overlapping another or a taken one.

    ``spans`` are (lead, kind, start, end) from all windows; what several windows
    found counts once, with its largest lead.
    """
    lead: dict[Span, float] = {}
    taken = sorted((a, b) for _, a, b in taken)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    for score, *span in spans:
        before = int(np.searchsorted(starts, span[2])) - 1
        if score > 0 and (before < 0 or reach[before] <= span[1]):
            lead[tuple(span)] = max(score, lead.get(tuple(span), 0))
    order = sorted(lead, key=lambda s: (s[2], s[1], s[0]))
    ends = np.array([s[2] for s in order])
    best, came = [0.0], []
    for i, span in enumerate(order):
        free = int(np.searchsorted(ends[:i], span[1], "right"))
        take = best[free] + lead[span]
        came.append(free if take > best[-1] else -1)
        best.append(max(take, best[-1]))
    out, i = [], len(order)
    while i:
        if came[i - 1] >= 0:
            out.append(order[i - 1])
            i = came[i - 1]
        else:
            i -= 1
    return out[::-1]


def _windows(texts: list[str]) -> Iterator[tuple[int, int]]:
    """(text, start) of every window with a digit or an at sign."""
    for doc, text in enumerate(texts):
        if CLUE.search(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            blocks = np.flatnonzero((points - 48 < 10) | (points == 64)) // STEP
            for block in np.unique(np.concatenate([blocks, np.maximum(blocks - 1, 0)])).tolist():
                yield doc, block * STEP


def find_spans(texts: list[str], model: Labeller) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns and those that the labeller adds.

    A span without digit and at sign is no personal data of these kinds, so
    windows without any need no labels.
    """
    base = [written(t) if CLUE.search(t) else [] for t in texts]
    found: list[list] = [[] for _ in texts]
    for lot in batched(_windows(texts) if model.trained else (), LANES):
        x = [codes(texts[doc][at:at + WINDOW]) for doc, at in lot]
        labels, lead = model.labels(np.stack([np.pad(w, (0, WINDOW - len(w))) for w in x], 1))
        for lane in np.flatnonzero(labels.any(0)).tolist():
            doc, at = lot[lane]
            for kind, start, end in _spans_of(labels[:, lane].tolist()):
                span = texts[doc][at + start:at + end]
                # What a window's edge cuts is whole in the next window.
                cut = (start == 0 and at > 0) or (end == WINDOW and at + end < len(texts[doc]))
                if not cut and CLUE.search(span) and plausible(kind, span):
                    found[doc].append((float(lead[start:end, lane].sum()), kind, at + start, at + start + len(span)))
    return [(b, reconcile(f, b)) for b, f in zip(base, found)]


def other_spellings(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """``text`` with its spans respelled in ways that the patterns miss, and where they are then."""
    out, made, at = [], [], 0
    size = 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        span = text[start:end]
        if kind == 0:
            span = re.sub("@", [" @ ", "@ ", " @"][rng.integers(3)], span)
        elif kind == 1:
            span = span.replace(".", [" . ", ". ", "-"][rng.integers(3)])
        elif kind == 2:
            digits = "".join(map(str, _digits(span)))
            span = [".", "/", " - "][rng.integers(3)].join(re.findall(".{1,4}", digits))
        else:
            span = span[1:] if rng.random() < 0.7 else "00" + span[1:]
        out += [text[at:start], span]
        size += start - at
        made.append((kind, size, size + len(span)))
        size += len(span)
        at = end
    return "".join([*out, text[at:]]), made


def train(docs: DataFrame, labelled_docs: int = LABELLED_DOCS, steps: int = STEPS) -> Labeller:
    """A labeller fitted on a bounded sample of ``docs`` (doc_id, text).

    The patterns label the sample. Half of it is then respelled, so that the
    labeller learns forms which the patterns miss. Texts without any digit or at
    sign teach nothing here and are left out, as are NULL ones. Without personal
    data in the sample the labeller finds nothing.
    """
    rows = docs.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    share = min(1.0, labelled_docs / max(1, rows.count()))
    # A long text gives the part around its first digit or at sign.
    part = F.substring("text", F.greatest(F.regexp_instr("text", F.lit("[0-9@]")) - 200, F.lit(1)), F.lit(1000))
    sample = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).select(
        part.alias("part")).distinct().toPandas()["part"].sort_values().tolist()
    rng, labelled = np.random.default_rng(0), []
    for text in sample:
        spans = written(text)
        labelled += [(text, spans), other_spellings(text, spans, rng)]
    model = Labeller()
    model.fit(labelled, steps)
    return model


def find_personal_data(docs: DataFrame, model: Labeller) -> DataFrame:
    """``docs`` plus written and added: arrays of (kind, start, end). No shuffle.

    ``written`` holds what the patterns find, ``added`` what only the labeller
    finds. Places count code points, the end lies behind the span. A NULL text
    has no spans; repeated rows are read each for itself. Columns of ``docs``
    with the names of the added ones are replaced.
    """
    def find(texts):
        spans = find_spans([t.decode() if t else "" for t in texts], model)
        return [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in part] for part in parts]
                for parts in zip(*spans)]

    span = "array<struct<kind string, start int, end int>>"
    return with_text_columns(docs, find, f"written {span}, added {span}")
