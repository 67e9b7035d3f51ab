"""Secret scans: known patterns, and a small convolutional network for the strings that match none.

Candidates are runs of key-like characters that are no plain word. The network reads a candidate's characters
and those around it. It is trained in numpy on what the patterns match, against strings that are surely
harmless; others that no pattern matches may be secrets, and teach nothing. On findings set aside, its scores
are calibrated to probabilities, and its threshold is the highest that still finds the demanded share of the
labelled secrets.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsus.llm.patterns import Span, digest, listed, replaced, secret_spans
from lapsus.llm.words import map_batches

KINDS = ("assign", "access", "hex", "learned")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
DIGIT = re.compile(r"[0-9]")
CASE_CHANGE = re.compile(r"[a-z][A-Z]")
#: Places where letters and digits meet, or upper case follows lower case.
TURN = re.compile(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")
#: A value's sign before a candidate, with a space and a quote at most between them.
GIVEN = re.compile(r"[:=]\x20?[\"']?$")
#: Characters before and after a candidate, and characters of it that are read at a time.
CONTEXT, PIECE = 16, 48
#: An unmatched string behind this many different contexts is a common name, not a secret.
COMMON = 3
WIDTH, EMBED, FILTERS = 5, 8, 24
#: Documents, on average, whose candidates are used for training, and pieces of them brought to the driver at most.
TRAINING_DOCUMENTS, TRAINING_PIECES = 20_000, 200_000
EPOCHS, BATCH = 6, 64
REDRAWN, LETTERS = 0.5, np.frombuffer(string.ascii_letters.encode(), np.uint8)
MIN_RECALL = 0.98


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each key-like run that has a digit or a change of case, or is given as a value."""
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if DIGIT.search(text, start, end) or CASE_CHANGE.search(text, start, end) or GIVEN.search(text[max(0, start - 3) : start]):
            found.append((start, end))
    return found


def harmless(candidate: str) -> bool:
    """Whether an unmatched string is surely no secret: a number, or words and numbers of some length."""
    return 8 * len(TURN.findall(candidate)) <= len(candidate)


def pieces(text: str, start: int, end: int) -> list[bytes]:
    """The whole candidate in pieces of equal width, each between the characters around it."""
    out = []
    for at in range(start, end, PIECE):
        stop = min(end, at + PIECE)
        before = text[max(0, at - CONTEXT) : at].encode("ascii", "replace").rjust(CONTEXT, b"\0")
        after = text[stop : stop + CONTEXT].encode("ascii", "replace").ljust(CONTEXT, b"\0")
        out.append(before + text[at:stop].encode("ascii", "replace").ljust(PIECE, b"\0") + after)
    return out


@dataclass
class CharacterNetwork:
    """Embedding, one convolution with the largest response over all positions, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray
    threshold: float = 2.0
    slope: float = 1.0  #: with `shift`, turns the network's log-odds into those of a secret
    shift: float = 0.0
    recall: float = float("nan")  #: shares of secrets and of other findings at the threshold, on those set aside
    false_alarms: float = float("nan")

    @classmethod
    def fresh(cls, seed: int = 3) -> CharacterNetwork:
        r = np.random.default_rng(seed)
        return cls(r.normal(size=(128, EMBED)) * 0.5, r.normal(size=(WIDTH * EMBED, FILTERS)) / 6, np.zeros(FILTERS), r.normal(size=FILTERS) / 5, np.zeros(1))

    def forward(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        near = np.lib.stride_tricks.sliding_window_view(chars, WIDTH, axis=1)
        patches = self.embed[near].reshape(*near.shape[:2], -1)
        response = patches @ self.filters + self.bias
        best = response.argmax(1)
        most = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return 1 / (1 + np.exp(-np.clip(most @ self.out + self.offset[0], -30, 30))), (near, patches, best, most)

    def score(self, chars: list[bytes]) -> np.ndarray:
        """Probability that each piece belongs to a secret."""
        codes = np.frombuffer(b"".join(chars), np.uint8).reshape(-1, CONTEXT + PIECE + CONTEXT)
        return self.calibrated(self.raw(codes))

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(codes[k : k + 512])[0] for k in range(0, len(codes), 512)] or [np.zeros(0)])

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * np.log(raw / (1 - raw)) - self.shift))

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, min_recall: float, other: np.ndarray) -> None:
        """Fit the calibration (Platt's, by Newton steps) and set the threshold on findings with both labels.

        The threshold keeps the demanded recall among the secrets, and among `other` ones, of another alphabet and context.
        """
        raw = self.raw(codes)
        x = np.stack([np.log(raw / (1 - raw)), np.ones(len(raw))], axis=1)
        n = np.array([(labels == 0).sum(), (labels == 1).sum()])
        target = np.where(labels == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
        loss = lambda w: np.sum(np.logaddexp(0, x @ w) - target * (x @ w))
        w = np.array([0.0, np.log((n[1] + 1) / (n[0] + 1))])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(2), x.T @ (p - target))
            while np.abs(step).max() > 1e-9 and loss(w - step) > loss(w):
                step /= 2
            w = w - step
        if w[0] > 0:  # else the scores do not tell secrets apart, and stay as they are
            self.slope, self.shift = map(float, w)
        score = self.calibrated(raw)
        lowest = lambda found: np.sort(found)[int((1 - min_recall) * len(found))]
        # Scores of the same piece differ in the last digits between batches.
        self.threshold = float(min(lowest(score[labels == 1]), lowest(self.calibrated(self.raw(other))))) * (1 - 1e-9)
        self.recall, self.false_alarms = (float((score[labels == k] >= self.threshold).mean()) for k in (1, 0))

    def learn(self, chars: np.ndarray, labels: np.ndarray, rate: float) -> None:
        p, (near, patches, best, most) = self.forward(chars)
        error = (p - labels) / len(labels)
        to_most = error[:, None] * self.out * (most > 0)
        rows = np.arange(len(chars))[:, None]
        chosen = patches[rows, best]  # [row, filter, patch]
        to_embed = np.zeros_like(self.embed)
        through = (to_most[:, :, None] * self.filters.T).reshape(len(chars), FILTERS, WIDTH, EMBED)
        np.add.at(to_embed, near[rows, best], through)
        self.out -= rate * most.T @ error
        self.offset -= rate * error.sum()
        self.filters -= rate * np.einsum("nf,nfp->pf", to_most, chosen)
        self.bias -= rate * to_most.sum(0)
        self.embed -= rate * to_embed


def redrawn(codes: np.ndarray, r: np.random.Generator) -> np.ndarray:
    """The pieces with other letters in place of their own; contexts stay."""
    out = codes.copy()
    own = out[:, CONTEXT:-CONTEXT]
    letters = (own | 32) - 97 < 26
    own[letters] = r.choice(LETTERS, letters.sum())
    return out


def train(found: list[bytes], labels: np.ndarray, min_recall: float = MIN_RECALL, seed: int = 3) -> CharacterNetwork:
    """Fit on four of five findings; calibrate and set the threshold on the fifth, or on all if it lacks a label.

    Half of the time, a finding's context is replaced by another's, so that secrets are also known by their
    own characters. In a share of the secrets, other letters are drawn, so that keys of other alphabets are known too. Without both labels nothing can be learned, and no candidate passes.
    """
    model, r = CharacterNetwork.fresh(seed), np.random.default_rng(seed)
    if len(set(labels)) < 2:
        return model
    codes = np.frombuffer(b"".join(found), np.uint8).reshape(-1, CONTEXT + PIECE + CONTEXT) & 127
    order = r.permutation(len(codes))
    tuning, fitting = order[: len(order) // 5], order[len(order) // 5 :]
    classes = [fitting[labels[fitting] == k] for k in (0, 1)]
    if not all(map(len, classes)):
        classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    for epoch in range(EPOCHS):
        for _ in range(max(40, min(400, len(fitting) // BATCH))):
            at = np.concatenate([r.choice(c, BATCH // 2) for c in classes])
            batch = codes[at].copy()
            swapped = r.random(len(at)) < 0.5
            other = codes[r.choice(len(codes), swapped.sum())]
            batch[swapped, :CONTEXT], batch[swapped, -CONTEXT:] = other[:, :CONTEXT], other[:, -CONTEXT:]
            secret = batch[len(at) // 2 :]
            secret[:] = np.where((r.random(len(secret)) < REDRAWN)[:, None], redrawn(secret, r), secret)
            model.learn(batch, labels[at], 0.5 if epoch < EPOCHS - 2 else 0.1)
    if len(set(labels[tuning])) < 2:
        tuning = order
    aside = codes[tuning][labels[tuning] == 1]
    other = redrawn(aside, r)
    around = codes[r.choice(len(codes), len(other))]
    other[:, :CONTEXT], other[:, -CONTEXT:] = around[:, :CONTEXT], around[:, -CONTEXT:]
    model.calibrate(codes[tuning], labels[tuning], min_recall, other)
    return model


def labelled_findings(
    docs: DataFrame, documents: int = TRAINING_DOCUMENTS, patterns: Callable[[str], list[Span]] = secret_spans, most: int = TRAINING_PIECES
) -> tuple[list[bytes], np.ndarray]:
    """Pieces of the candidates in a hash sample of about `documents` documents, and their labels; `most` pieces at most.

    1 where a pattern matches; 0 for harmless strings, and for those that stand in COMMON different contexts. Other
    strings are left out.
    """
    share = min(1.0, documents / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def collect(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, labels = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = candidates(text)
            known = patterns(text) if spans else []
            for start, end in spans:
                new = pieces(text, start, end)
                found += new
                matched = any(a < end and start < b for _, a, b in known)
                labels += [1 if matched else 0 if harmless(text[start:end]) else None] * len(new)
        yield pa.record_batch([pa.array(found, pa.binary()), pa.array(labels, pa.int32())], ["piece", "label"])

    found = map_batches(chosen.select("text"), collect, "piece binary, label int")
    rows = found.orderBy(F.xxhash64("piece"), "piece", "label").limit(most).toPandas()
    contexts = rows.piece.map(lambda p: bytes(p[:CONTEXT])).groupby(rows.piece.map(lambda p: bytes(p[CONTEXT:-CONTEXT]))).transform("nunique")
    rows.loc[rows.label.isna() & (contexts >= COMMON), "label"] = 0
    rows = rows[rows.label.notna()]
    return [bytes(p) for p in rows.piece], rows.label.to_numpy(int)


def find_secrets(model: CharacterNetwork, texts: list[str | None]) -> list[list[Span]]:
    """The spans of each text: known patterns, and candidates that the network accepts and no pattern touches."""
    found, asked, owners = [secret_spans(text or "") for text in texts], [], []
    for i, text in enumerate(texts):
        for start, end in candidates(text or ""):
            if not any(a < end and start < b for _, a, b in found[i]):
                new = pieces(text, start, end)
                asked += new
                owners += [(i, start, end)] * len(new)
    for i, start, end in sorted({o for o, p in zip(owners, model.score(asked), strict=True) if p >= model.threshold}):
        found[i].append(("learned", start, end))
    return found


def scan_secrets(docs: DataFrame, model: CharacterNetwork) -> DataFrame:
    """(doc_id, spans) for every document; spans are (kind, start, end) in code points.

    Null and empty texts have no spans. Repeated rows are treated alike; other columns are not read.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = find_secrets(model, batch.column("text").to_pylist())
        yield pa.record_batch([batch.column("doc_id"), pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found], SPANS)], ["doc_id", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, model: CharacterNetwork) -> DataFrame:
    """The rows of `docs` with every secret in `text` replaced by its kind in angle brackets; null stays null."""

    def redact(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column("text").to_pylist()
        clean = [replaced(t, s) if s else t for t, s in zip(texts, find_secrets(model, texts), strict=True)]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return map_batches(docs, redact, docs.schema)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def span_digest(found: DataFrame, base: tuple[str, ...], more: tuple[str, ...]) -> DataFrame:
    """doc_id, the number of spans of each base kind, the digest of the base spans, and all spans as text."""

    def state(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        spans = [[(s["kind"], s["start"], s["end"]) for s in row or ()] for row in batch.column("spans").to_pylist()]
        counts = [pa.array([sum(k == kind for k, _, _ in row) for row in spans], pa.int64()) for kind in base]
        digests = pa.array([digest(listed([s for s in row if s[0] in base], base)) for row in spans])
        names = ["doc_id", *(f"n_{kind}" for kind in base), "base_sha256", "spans"]
        yield pa.record_batch([batch.column("doc_id"), *counts, digests, pa.array([listed(row, base + more) for row in spans])], names)

    counts = "".join(f", n_{kind} long" for kind in base)
    return map_batches(found.select("doc_id", "spans"), state, f"doc_id long{counts}, base_sha256 string, spans string")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by kind, the patterns' digest, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return span_digest(scan_secrets(docs, train(*labelled_findings(docs))), KINDS[:3], KINDS[3:])
