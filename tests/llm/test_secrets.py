"""Secrets that no pattern matches. All keys and texts here are made up for the test."""

import random
import string

import pytest

from lapsus.llm import secrets
from lapsus.llm.patterns import secret_spans

WORDS = ["river", "mountain", "answering", "question", "Table", "somewhere", "yesterday", "committee", "green", "PAPER"]


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    draw = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    hexes = [(k, f"{prose(20)} {draw('0123456789abcdef', 40)} {prose(9)}") for k in range(300)]
    plain = [(1000 + k, f"{prose(15)} {r.randrange(10**9, 10**16)} {prose(9)}: {r.choice(WORDS)} model-{k % 5}x {prose(4)}") for k in range(300)]
    hidden = {2000 + k: draw(string.ascii_letters + string.digits, r.choice((24, 32, 60))) for k in range(60)}
    return hexes + plain + [(k, f"{prose(9)} {key} {prose(9)}") for k, key in hidden.items()], hidden


def test_keys_that_no_pattern_matches_are_found(spark, corpus):
    rows, hidden = corpus
    docs = spark.createDataFrame([*rows, (5000, None), (5001, ""), (5002, "word " * 200_000)], "doc_id long, text string")
    model = secrets.train(*secrets.labelled_findings(docs))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.scan_secrets(docs, model).collect()}
    texts = dict(rows)
    assert not any(secret_spans(texts[k]) for k in hidden)
    found = [k for k, key in hidden.items() if any(texts[k][a:b] == key for _, a, b in spans[k])]
    assert len(found) >= 0.9 * len(hidden)
    false_alarms = [k for k in range(1000, 1300) if spans[k]]
    assert len(false_alarms) <= 3
    assert spans[5000] == spans[5001] == spans[5002] == []


def test_training_pieces_are_bounded_and_repeatable(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    few, labels = secrets.labelled_findings(docs, most=100)
    assert 0 < len(few) <= 100 and set(labels) <= {0, 1}
    assert few == secrets.labelled_findings(docs.repartition(5), most=100)[0]
