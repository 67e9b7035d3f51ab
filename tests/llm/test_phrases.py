"""Phrase mining against counting every phrase. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lapsus.llm.phrases import mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def brute_force(rows: list[tuple], top: int, least: int, longest: int = 5) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        scored = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * phrases[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -phrases[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Common and rare words, set phrases in a third of all texts, ties, odd rows, and columns with clashing names."""
    r = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    rows = []
    for i in range(400):
        text = r.choices(words, [1 / (k + 1) for k in range(60)], k=r.randint(0, 40))
        if i % 3 == 0:
            text[3:3] = "Once upon a time there".split()
        gaps = [" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]
        rows.append((i, "".join(w + r.choice(gaps) for w in text), r.choice(["en", "de", "de", None]), "clash", 1))
    rows += [(900, "ab cd " * 20_000, "fr", "", 0), (901, None, "en", "", 0), (902, "", "it", "", 0), (903, " ., ", None, "", 0)]
    return rows + rows[:5]


@pytest.mark.parametrize(("top", "least"), [(2000, 5), (7, 3)])
def test_phrases_match_brute_force(spark, rows, top, least):
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), top, least)
    assert sorted(tuple(x) for x in found.collect()) == brute_force(rows, top, least)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
