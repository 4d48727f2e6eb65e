"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

Each word enters the network as a few numbers: what the word itself and its leading and trailing
characters say about toxicity, as log-odds learned from labelled documents. The network reads
windows of ``WINDOW`` words, each overlapping the next, and a document scores as its worst window.
The weights are trained with numpy on a bounded sample of labelled documents; scoring runs over
all documents in Arrow batches without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.llm.words import CodeIndex, Words, byte_texts, slices

WINDOW = 32
STRIDE = 24
MOST_TRAINING_DOCS = 3000  # of each class
THRESHOLD = 0.5

_PIECES = [("leading", 4), ("leading", 5), ("leading", 6), ("trailing", 4)]
_HIDDEN = 6


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Bidirectional GRU, attention pooling and a logistic output over windows of vectors."""

    def __init__(self, inputs: int, hidden: int = _HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.weights = {
            "w": draw(2, inputs, 3 * hidden), "u": draw(2, hidden, 3 * hidden), "b": np.zeros((2, 1, 3 * hidden), np.float32),
            "q": draw(2 * hidden, 1)[:, 0], "v": draw(2 * hidden, 1)[:, 0], "c": np.zeros(1, np.float32),
        }
        self.hidden = hidden

    def forward(self, x: np.ndarray, real: np.ndarray, trace: bool = False):
        """Logits of windows ``x`` (windows, words, inputs); ``real`` marks words, not padding."""
        p, n = self.weights, self.hidden
        both, mask = np.stack([x, x[:, ::-1]]), np.stack([real, real[:, ::-1]])[..., None].astype(x.dtype)
        gates = np.matmul(both, p["w"][:, None]) + p["b"][:, None]
        h = np.zeros((2, len(x), n), x.dtype)
        states, steps = np.empty((2, len(x), x.shape[1], n), x.dtype), []
        for t in range(x.shape[1]):
            own, past = gates[:, :, t], h @ p["u"]
            zr = _sigmoid(own[..., : 2 * n] + past[..., : 2 * n])
            z, r = zr[..., :n], zr[..., n:]
            new = np.tanh(own[..., 2 * n :] + r * past[..., 2 * n :])
            step = mask[:, :, t] * (1 - z) * (new - h)
            if trace:
                steps.append((h, z, r, new, past[..., 2 * n :]))
            h = h + step
            states[:, :, t] = h
        out = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        weight = np.where(real, out @ p["q"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True)) * real
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("bt,bth->bh", weight, out)
        logits = pooled @ p["v"] + p["c"][0]
        return (logits, both, mask, steps, out, weight, pooled) if trace else logits

    def gradients(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        p, n = self.weights, self.hidden
        logits, both, mask, steps, out, weight, pooled = self.forward(x, real, trace=True)
        d = ((_sigmoid(logits) - target) / len(x)).astype(x.dtype)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["v"], grad["c"] = pooled.T @ d, np.array([d.sum()], x.dtype)
        d_pooled = d[:, None] * p["v"]
        d_weight = np.einsum("bh,bth->bt", d_pooled, out)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=1, keepdims=True))
        grad["q"] = np.einsum("bt,bth->h", d_score, out)
        d_out = weight[..., None] * d_pooled[:, None] + d_score[..., None] * p["q"]
        d_states = np.stack([d_out[..., :n], d_out[:, ::-1, n:]])
        d_h = np.zeros((2, len(x), n), x.dtype)
        for t in reversed(range(x.shape[1])):
            h, z, r, new, past = steps[t]
            d_h = d_h + d_states[:, :, t]
            d_step = d_h * mask[:, :, t]
            d_new = d_step * (1 - z) * (1 - new**2)
            d_own = np.concatenate([-d_step * (new - h) * z * (1 - z), d_new * past * r * (1 - r), d_new], axis=2)
            d_past = np.concatenate([d_own[..., : 2 * n], d_new * r], axis=2)
            grad["w"] += both[:, :, t].transpose(0, 2, 1) @ d_own
            grad["b"] += d_own.sum(axis=1, keepdims=True)
            grad["u"] += h.transpose(0, 2, 1) @ d_past
            d_h = d_h - d_step * (1 - z) + d_past @ p["u"].transpose(0, 2, 1)
        return grad

    def train(self, x: np.ndarray, real: np.ndarray, target: np.ndarray, steps: int, seed: int, rate: float = 0.01, batch: int = 128) -> None:
        """Adam on random batches, which hold both classes in like measure where both exist."""
        rng, first, second = np.random.default_rng(seed), {}, {}
        share = np.where(target > 0, 0.5 / max(1, (target > 0).sum()), 0.5 / max(1, (target <= 0).sum()))
        for step in range(1, steps + 1):
            rows = rng.choice(len(x), batch, p=share / share.sum())
            for k, g in self.gradients(x[rows], real[rows], target[rows]).items():
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * g**2
                self.weights[k] = (self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


class Evidence:
    """Log-odds of toxicity of words and of their leading and trailing characters."""

    def __init__(self, words: Words, toxic: np.ndarray, docs: np.ndarray):
        """Counts each piece once a document, over the documents ``docs`` of ``words``."""
        n_bad = toxic[docs].sum()
        n_good = len(docs) - n_bad
        self.tables = []
        for piece in range(len(_PIECES) + 1):
            codes = self._piece(words, piece)
            seen = [np.unique(codes[words.first[k] : words.first[k + 1]]) for k in docs]
            bad, good = (np.concatenate([codes[:0], *(s for s, k in zip(seen, docs) if (toxic[k] > 0) == kind)]) for kind in (True, False))
            del codes, seen
            code, n = np.unique(np.concatenate([bad, good]), return_counts=True)
            code = code[n >= 3]
            bad, good = (np.bincount(place, minlength=len(code)) for place in (CodeIndex(code).places(bad)[1], CodeIndex(code).places(good)[1]))
            odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
            telling = np.abs(odds) > 1.5
            self.tables.append((CodeIndex(code[telling]), (odds[telling] / 4).astype(np.float32)))

    @staticmethod
    def _piece(words: Words, piece: int) -> np.ndarray:
        """Codes of the words themselves, or of one of the _PIECES of each."""
        if piece == 0:
            return words.codes
        side, size = _PIECES[piece - 1]
        return getattr(words, side)(size)

    def vectors(self, words: Words, out: np.ndarray | None = None, rows: np.ndarray | None = None) -> np.ndarray:
        """One row of numbers for each word, zeros for words that tell nothing.

        With ``out`` and ``rows``, fills those rows of ``out`` only.
        """
        out = np.zeros((len(words.codes), len(self.tables)), np.float32) if out is None else out
        for k, (index, odds) in enumerate(self.tables):
            at, place = index.places(self._piece(words, k))
            if rows is not None:
                at, place = at[rows[at]], place[rows[at]]
            out[at, k] = odds[place]
        return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows that cover each text: its text, first word and number of words."""
    counts = np.diff(first)
    times = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(counts)), times)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)) * STRIDE
    return owner, first[owner] + start, np.minimum(WINDOW, counts[owner] - start)


def _gather(vectors: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    real = np.arange(WINDOW) < size[:, None]
    x = vectors[np.minimum(start[:, None] + np.arange(WINDOW), max(0, len(vectors) - 1))] if len(vectors) else np.zeros((len(start), WINDOW, len(_PIECES) + 1), np.float32)
    return x * real[..., None], real


class ToxicityModel:
    """Scores texts between 0 and 1. Train with ``fit``."""

    def __init__(self, evidence: Evidence, network: GatedNetwork, scale: tuple[float, float]):
        self.evidence, self.network, self.scale = evidence, network, scale

    def _worst(self, vectors: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's highest window logit, with the first word and size of that window."""
        owner, start, size = windows(first)
        told = np.r_[0, np.cumsum(vectors.any(axis=1))]
        logits = np.empty(len(owner), np.float32)
        silent = told[start + size] == told[start]
        sizes = np.arange(WINDOW + 1)  # windows of words that tell nothing differ in their size only
        logits[silent] = self.network.forward(*_gather(np.zeros((WINDOW, vectors.shape[1]), np.float32), 0 * sizes, sizes))[size[silent]]
        for part in np.array_split(np.flatnonzero(~silent), (~silent).sum() // 4096 + 1):
            if len(part):
                logits[part] = self.network.forward(*_gather(vectors, start[part], size[part]))
        order = np.lexsort((-logits, owner))
        best = order[np.unique(owner[order], return_index=True)[1]]
        return logits[best], start[best], size[best]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        words = Words(texts)
        logits = self._worst(self.evidence.vectors(words), words.first)[0].astype(np.float64)
        return _sigmoid(self.scale[0] * logits + self.scale[1])

    @classmethod
    def fit(cls, texts: list[bytes | None], toxic: list[int], seed: int = 1) -> ToxicityModel:
        """Train on labelled texts.

        The network sees each half of the texts through the evidence of the other half, so it
        learns how far to trust that evidence. Training begins with the window of the strongest
        evidence of each text, and goes on with the window that the network finds worst. Without
        labels of both classes every text is taken for the one that there is, or for clean.
        """
        words, toxic = Words(texts), np.array(toxic, np.float32)
        if len(set(toxic.tolist())) < 2:
            return cls(Evidence(words, toxic, np.arange(len(texts))), GatedNetwork(len(_PIECES) + 1), (0.0, 30.0 if toxic.any() else -30.0))
        half = np.random.default_rng(seed).random(len(texts)) < 0.5
        vectors = np.zeros((len(words.codes), len(_PIECES) + 1), np.float32)
        for own in (half, ~half):
            Evidence(words, toxic, np.flatnonzero(~own)).vectors(words, vectors, np.repeat(own, np.diff(words.first)))
        model = cls(Evidence(words, toxic, np.arange(len(texts))), GatedNetwork(vectors.shape[1], seed=seed), (1.0, 0.0))
        first = words.first
        del words
        who, start, size = windows(first)
        told = np.r_[0, np.cumsum(vectors.sum(axis=1))]
        order = np.lexsort((told[start] - told[start + size], who))
        best = order[np.unique(who[order], return_index=True)[1]]
        start, size = start[best], size[best]
        for turn, steps in enumerate((200, 100, 100)):
            model.network.train(*_gather(vectors, start, size), toxic, steps, seed + turn)
            logits, start, size = model._worst(vectors, first)
        a, b = 1.0, 0.0
        for _ in range(200):  # logistic fit of the label to a text's worst window
            error = _sigmoid(a * logits + b) - toxic
            curve = _sigmoid(a * logits + b) * (1 - _sigmoid(a * logits + b)) + 1e-3
            b -= error.mean() / curve.mean()
            a = max(0.1, a - (error * logits).mean() / (curve * logits**2).mean())
        model.scale = (float(a), float(b))
        return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id as text, mod 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_on(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_DOCS) -> ToxicityModel:
    """A model of the labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1). At most ``most`` documents of each class take part,
    chosen by a hash of their id; they are what goes to the driver.
    """
    learn = labels.where(~held_out()).where("toxic in (0, 1)").select(F.col("doc_id").alias("label_id"), "toxic")
    chosen = [learn.where(F.col("toxic") == k).orderBy(F.xxhash64("label_id"), "label_id").limit(most) for k in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * most rows
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "toxic").toArrow()
    rows = rows.sort_by("doc_id")
    return ToxicityModel.fit(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    ``score`` is between 0 and 1 and ``predicted`` is 1 from THRESHOLD on. Whole texts count.
    Null, empty and wordless texts get the score of a window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for start, end in slices(texts):
                score = shared.value.score(texts[start:end])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], pa.array(score)], names=["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, score double").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below THRESHOLD, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            clean = [shared.value.score(texts[start:end]) < THRESHOLD for start, end in slices(texts)]
            yield batch.filter(pa.array(np.concatenate(clean or [np.zeros(0, bool)])))

    return docs.mapInArrow(run, docs.schema)
