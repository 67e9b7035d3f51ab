"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of its own embedding and those of its character n-grams. The network scores
every window of 64 words, each overlapping the next; a text is as toxic as its worst window.
Training is plain numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm.grams import gram_buckets
from lapsus.llm.words import Words, distinct, fold, map_batches, words

WINDOW, STRIDE = 64, 48
BUCKETS, INPUTS, HIDDEN = 1 << 15, 16, 8
#: Character n-grams, and the word itself: no word is as long as the last size.
SIZES = (3, 5, 1 << 40)
#: Labelled documents per class that are brought to the driver, and the longest of them.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 20_000
EPOCHS, BATCH = 6, 256
THRESHOLD = 0.7
WINDOWS_AT_ONCE = 1024
#: Most windows of toxic documents that one pass of the training learns from.
WINDOWS_PER_EPOCH = 1800


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sums_by(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their rows of values."""
    order = np.argsort(codes, kind="stable")
    first = np.flatnonzero(np.diff(codes[order], prepend=-1))
    return codes[order][first], np.add.reduceat(values[order], first, axis=0)


@dataclass
class Network:
    """Weights; the leading 2 of the recurrent ones is the direction."""

    table: np.ndarray
    inward: np.ndarray  #: [2, INPUTS, 3 * HIDDEN]: update, reset, new state
    across: np.ndarray  #: [2, HIDDEN, 3 * HIDDEN]
    bias: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    offset: np.ndarray
    cut: float = 0.0
    slope: float = 1.0
    squares: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 5) -> Network:
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        table = (r.normal(size=(BUCKETS, INPUTS)) * 0.1).astype(np.float32)
        zeros = np.zeros((2, 3 * HIDDEN), np.float32)
        return cls(table, normal(2, INPUTS, 3 * HIDDEN), normal(2, HIDDEN, 3 * HIDDEN), zeros, np.zeros(2 * HIDDEN, np.float32), normal(2 * HIDDEN, 1)[:, 0], np.zeros(1, np.float32))

    def inputs(self, buckets: np.ndarray, ptr: np.ndarray) -> np.ndarray:
        """The input vector of each word from its n-grams, and a row of zeros for padding."""
        counts = np.diff(ptr)
        order = np.argsort(-counts)
        start, x = ptr[:-1][order], np.zeros((len(ptr), INPUTS), np.float32)
        ordered = -counts[order]
        for k in range(int(counts.max(initial=0))):
            n = np.searchsorted(ordered, -k)
            x[:n] += self.table.take(buckets[start[:n] + k], axis=0, mode="clip")
        x[:-1] /= np.sqrt(-ordered)[:, None]
        x[order] = x[:-1].copy()
        return x

    def run(self, x: np.ndarray, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Log-odds of windows [step, window] of word codes; the last row of x is padding."""
        steps, n = codes.shape
        inside = (codes < len(x) - 1).astype(np.float32)
        states, kept = np.zeros((steps, 2 * HIDDEN, n), np.float32), []
        entering = np.ascontiguousarray(x.take(codes, axis=0, mode="clip").transpose(0, 2, 1))
        for d in (0, 1):
            inward, across, h = np.ascontiguousarray(self.inward[d].T), np.ascontiguousarray(self.across[d].T), np.zeros((HIDDEN, n), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                a, q = inward @ entering[t], across @ h
                a += self.bias[d][:, None]
                gates = a[: 2 * HIDDEN] + q[: 2 * HIDDEN]
                gates *= 0.5
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                z, r = gates[:HIDDEN], gates[HIDDEN:]
                new = r * q[2 * HIDDEN :]
                new += a[2 * HIDDEN :]
                np.tanh(new, out=new)
                if keep:
                    kept.append((d, t, h, z, r, new, q[2 * HIDDEN :]))
                move = new - h
                move *= (1 - z) * inside[t]
                h = np.add(h, move, out=states[t, d * HIDDEN : (d + 1) * HIDDEN])
        weight = np.exp(np.clip(np.einsum("thn,h->tn", states, self.attend), -20, 20)) * inside
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tn,thn->hn", weight, states)
        return self.out @ pooled + self.offset[0], (states, weight, pooled, inside, kept)

    def learn(self, buckets: np.ndarray, ptr: np.ndarray, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the log loss of a batch of windows."""
        x = self.inputs(buckets, ptr)
        logits, (states, weight, pooled, inside, kept) = self.run(x, codes, keep=True)
        error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        to_pooled = self.out[:, None] * error
        along = np.einsum("thn,hn->tn", states, to_pooled)
        to_weight = weight * (along - np.einsum("tn,tn->n", weight, along))
        to_states = weight[:, None] * to_pooled + to_weight[:, None] * self.attend[:, None]
        grads = {"out": pooled @ error, "offset": error.sum(keepdims=True), "attend": np.einsum("thn,tn->h", states, to_weight)}
        to_inward, to_across, to_bias, to_x = np.zeros_like(self.inward), np.zeros_like(self.across), np.zeros_like(self.bias), np.zeros_like(x)
        for d in (0, 1):
            back, entering = np.zeros((HIDDEN, codes.shape[1]), np.float32), np.empty((len(codes), 3 * HIDDEN, codes.shape[1]), np.float32)
            for _, t, h, z, r, new, q in reversed([k for k in kept if k[0] == d]):
                back = back + to_states[t, d * HIDDEN : (d + 1) * HIDDEN]
                moved = inside[t] * back
                to_new = moved * (1 - z) * (1 - new * new)
                to_r = to_new * q * r * (1 - r)
                np.concatenate([moved * (h - new) * z * (1 - z), to_r, to_new], out=entering[t])
                through = entering[t].copy()
                through[2 * HIDDEN :] *= r
                to_across[d] += h @ through.T
                back = back - moved * (1 - z) + self.across[d] @ through
            used, by_word = sums_by(codes.ravel(), entering.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN))
            to_inward[d], to_bias[d] = x[used].T @ by_word, by_word.sum(0)
            to_x[used] += by_word @ self.inward[d].T
        to_words = to_x[:-1] / np.sqrt(np.diff(ptr))[:, None]
        rows, to_table = sums_by(buckets, np.repeat(to_words, np.diff(ptr), axis=0))
        grads |= {"inward": to_inward, "across": to_across, "bias": to_bias}
        for name, grad in grads.items():
            self.step(name, slice(None), grad, rate)
        self.step("table", rows, to_table, rate)

    def step(self, name: str, rows, grad: np.ndarray, rate: float) -> None:
        """Adagrad: each weight moves by its gradient over the root of its summed squares."""
        value = getattr(self, name)
        square = self.squares.setdefault(name, np.full_like(value, 1e-8))
        square[rows] += grad * grad
        value[rows] -= rate * grad / np.sqrt(square[rows])


def windows(w: Words, codes: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes [step, window] of every window, and the text of each; together they hold every word."""
    n_words = np.diff(w.ptr)
    n = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), n)
    start = w.ptr[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    at = start + np.arange(WINDOW)[:, None]
    return np.where(at < w.ptr[text + 1], np.append(codes, padding)[np.minimum(at, len(codes))], padding), text


def text_logits(model: Network, w: Words) -> np.ndarray:
    """Log-odds of the worst window of each text; -inf without words."""
    codes, first = distinct(w.hash)
    x = model.inputs(*gram_buckets(w, first, SIZES, BUCKETS))
    parts, text = windows(w, codes, len(first))
    out = np.full(len(w.ptr) - 1, -np.inf)
    for k in range(0, len(text), WINDOWS_AT_ONCE):
        part = slice(k, k + WINDOWS_AT_ONCE)
        np.maximum.at(out, text[part], model.run(x, parts[:, part])[0])
    return out


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> Network:
    """Fit on four of five documents, then set the cut between the classes on the fifth.

    A toxic document need not be toxic throughout. After two passes over windows drawn at random, it is
    therefore learned from its worst quarter of windows only, as the model then sees them. Without any
    document there is nothing to learn, and all texts score 0.
    """
    model, r = Network.fresh(seed), np.random.default_rng(seed)
    if not len(texts):
        model.cut = 1e9
        return model
    (w,) = words(pa.array(texts, pa.string()), size=1 << 60)
    codes, first = distinct(w.hash)
    buckets, ptr = gram_buckets(w, first, SIZES, BUCKETS)
    parts, text = windows(w, codes, len(first))
    tuning = np.arange(len(texts)) % 5 == 4
    if tuning.all() or len(set(labels[~tuning])) < 2:
        tuning[:] = False
    usable = np.flatnonzero(~tuning[text])
    positive, negative = usable[labels[text[usable]] == 1], usable[labels[text[usable]] == 0]
    for epoch in range(EPOCHS):
        chosen = r.permutation(positive)[:WINDOWS_PER_EPOCH]
        if epoch >= 2 and len(positive):
            x, scores = model.inputs(buckets, ptr), np.full(len(text), -np.inf)
            for k in range(0, len(positive), WINDOWS_AT_ONCE):
                at = positive[k : k + WINDOWS_AT_ONCE]
                scores[at] = model.run(x, parts[:, at])[0]
            order = positive[np.lexsort((-scores[positive], text[positive]))]
            owner = text[order]
            start = np.searchsorted(owner, owner)
            chosen = order[np.arange(len(order)) - start < np.maximum(1, (np.searchsorted(owner, owner, "right") - start) // 4)]
            chosen = r.permutation(chosen)[:WINDOWS_PER_EPOCH]
        others = r.permutation(negative)[: max(len(chosen), 1000)]
        for at in np.array_split(r.permutation(np.concatenate([chosen, others])), max(1, (len(chosen) + len(others)) // BATCH)):
            if not len(at):
                continue
            part = parts[:, at]
            used, local = np.unique(part, return_inverse=True)
            used = used[used < len(first)]
            lengths = np.diff(ptr)[used]
            own = np.concatenate([[0], np.cumsum(lengths)])
            grams = buckets[np.repeat(ptr[used] - own[:-1], lengths) + np.arange(own[-1])]
            model.learn(grams, own, np.minimum(local.reshape(part.shape), len(used)), labels[text[at]].astype(np.float32), 0.05 if epoch < 5 else 0.02)
    model.squares.clear()
    logits = text_logits(model, w)
    judged = (tuning if len(set(labels[tuning])) == 2 else np.ones(len(texts), bool)) & np.isfinite(logits)
    if len(set(labels[judged])) == 2:
        order = np.sort(logits[judged])
        cuts = (order[1:] + order[:-1]) / 2
        bad, good = np.sort(logits[judged & (labels == 1)]), np.sort(logits[judged & (labels == 0)])
        missed = np.searchsorted(bad, cuts) / len(bad) + (len(good) - np.searchsorted(good, cuts)) / len(good)
        best = np.flatnonzero(missed <= missed.min() + 1e-12)
        model.cut = float((cuts[best[0]] + cuts[best[-1]]) / 2)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Up to `documents` texts of each label, chosen by a hash of their ids, none over 20,000 characters."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    wanted = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(*order).limit(documents) for k in (0, 1)]
    ids = wanted[0].unionAll(wanted[1])
    short = docs.where(F.length("text") <= TRAINING_CHARACTERS).select("doc_id", "text")
    rows = short.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    return list(rows.text), rows.toxic.to_numpy()


def score_toxicity(docs: DataFrame, model: Network) -> DataFrame:
    """(doc_id, score, predicted) for every document, from the whole text alone.

    Texts without words, null ones too, score 0. Repeated rows score alike; other columns are not read.
    """

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for w in words(batch.column("text")):
            value = sigmoid(model.slope * (text_logits(model, w) - model.cut) + np.log(THRESHOLD / (1 - THRESHOLD)))
            value[np.diff(w.ptr) == 0] = 0
            ids = batch.column("doc_id").slice(w.first, len(value))
            yield pa.record_batch([ids, pa.array(value), pa.array((value >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, predicted int")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(*labelled_sample(docs, labels.where(fold(F.col("doc_id"), 3) != 1)))
    return score_toxicity(docs, model).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")
