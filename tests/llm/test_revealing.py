"""Names that give a person away, labels that are missing, and languages beyond the usual. All data here is made up."""

from __future__ import annotations

import random
import time

import pytest

from lapsus.llm import disclosure, language, toxicity
from lapsus.llm.patterns import personal_spans
from lapsus.sources.tables import new_work_dir

WORDS = "river stone walk under light garden window quiet table morning paper cloud".split()


def test_name_of_one_address_is_marked_everywhere(spark):
    r = random.Random(2)
    filler = lambda n: " ".join(r.choices(WORDS, k=n))
    rows = [(i, f"{filler(9)} Zorbix, zx@example.com {filler(9)}") for i in range(50)]
    rows += [(100 + i, f"é {filler(12)} (zorbix) {filler(4)}") for i in range(3)]
    rows += [(200 + i, f"{filler(8)} u{i}@example.com {filler(8)}") for i in range(50)]
    rows += [(300 + i, filler(20)) for i in range(300)]
    rows += [(700 + i, "Copied nobody@example.com once") for i in range(20)]  # copies of one text make no name
    found = {x.doc_id: x.spans for x in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        marked = [text[s.start : s.end].lower() for s in found[doc_id] if s.kind in disclosure.MORE_KINDS]
        assert marked == ["zorbix"] * text.lower().count("zorbix"), text


def test_words_near_many_addresses_take_linear_time():
    start = time.process_time()
    for text in ("a@b.cd stop " * 100_000, "漢字" * 50_000 + " a@b.cd " + "漢字" * 50_000):
        disclosure.near_words(text, personal_spans(text))
    assert time.process_time() - start < 30


def test_near_words_touch_no_span():
    text = "one two a@b.cd, three (four) 1.2.3.4 x"
    found = disclosure.near_words(text, personal_spans(text))
    assert {(k, w) for k, _, w, _, _ in found} == {(k, w) for k in ("email", "ip") for w in ("one", "two", "three", "four", "x")}


@pytest.mark.parametrize("emptied", ["labels", "documents"])
def test_toxicity_without_anything_to_learn_from(spark, emptied):
    folder = new_work_dir(spark, "test_toxicity")
    tables = {"documents": ([(1, "some words"), (2, None)], "doc_id long, text string"), "labels": ([(1, 1, 0)], "doc_id long, toxic int, quality int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([] if name == emptied else rows, schema).write.parquet(f"{folder}/{name}.parquet")
    found = toxicity.toxicity_report(spark, folder).collect()
    assert sorted((x.doc_id, x.predicted) for x in found) == ([] if emptied == "documents" else [(1, 0), (2, 0)])


def test_three_hundred_languages(spark):
    r = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for k in range(300):
        own = ["".join(r.choices(letters, k=6)) for _ in range(8)]
        rows += [(2 * k + i, f"l{k:03d}", " ".join(r.choices(own, k=40))) for i in range(2)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language.identify_languages(frame, language.fit(frame.where("doc_id % 2 = 0"))).join(frame, "doc_id").collect()
    assert all(x.lang_pred == x.lang for x in found)


def test_text_in_an_unlearned_script_is_no_known_language(spark):
    rows = [(1, "en", "river stone walk " * 9), (2, "de", "größe schön über " * 9), (3, None, "สวัสดี ครับ ผม"), (4, None, "สวัสดี ครับ ผม river")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(frame)
    scores = {x.doc_id: x.score for x in language.identify_languages(frame, model).collect()}
    assert scores == {1: 1.0, 2: 1.0, 3: 0.0, 4: 0.25}
    assert {x.doc_id for x in language.keep_identified(frame, model, 0.3).collect()} == {1, 2}
