"""Scores of whole texts against plain counting."""

from __future__ import annotations

import math
import random
from collections import Counter

from lapsus.llm import language_model

START, END = "<start>", "<end>"  # no text here holds these words


def pairs(text: str | None) -> list[tuple[str, str]]:
    words = (text or "").lower().split()
    return list(zip([START, *words], [*words, END], strict=True))


def test_scores_count_every_pair(spark):
    r = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    training = [" ".join(r.choices(words, range(60, 0, -1), k=r.randint(0, 30))) for _ in range(80)] + [None, "once only"]
    texts = [*training[:10], "w1 w2 never w3", "once only", "Once w1 only", "", None, "never seen"]
    counts = Counter(pair for text in training for pair in pairs(text))
    alone, before, after = Counter(), Counter(), Counter()
    for (first, second), n in counts.items():
        alone[second] += n
        before[first] += n
        after[first] += 1
    total, step = sum(alone.values()), math.log10(max(before.values()) / 0.25) / 255

    def log10(first: str, second: str) -> float:
        single = (alone[second] + 0.5) / (total + 0.5 * (len(alone) + 1))
        if first not in before:
            return math.log10(single)
        discounted = max(counts[first, second] - 0.75, 0) / before[first]
        return math.log10(discounted + 0.75 * after[first] / before[first] * single)

    def table(rows: list[str | None]):
        return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")

    scored = {row.doc_id: row.score for row in language_model.score_texts(table(texts), table(training)).collect()}
    for i, text in enumerate(texts):
        expected = [log10(*pair) for pair in pairs(text)]
        assert abs(scored[i] - sum(expected)) <= len(expected) * (step / 2 + 1e-5), text
