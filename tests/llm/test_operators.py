"""Corpus operators on small made-up texts: brute-force results, round trips, held-out accuracy and odd rows.

All texts, addresses, card numbers and secrets here are invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsus.llm import disclosure, language, language_model, mixing, near_duplicates, neighbours, pieces, quality, secrets, toxicity
from lapsus.llm.elias_fano import EliasFano
from lapsus.llm.patterns import replaced
from lapsus.llm.words import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kind string, score double"
WORDS = {
    "en": "the of and river stone walk under light garden window quiet table morning".split(),
    "de": "der die und wasser schnell straße über gehen größe schön tisch morgen licht".split(),
    "el": "και το νερό πέτρα φως κήπος παράθυρο τραπέζι πρωί ήσυχο δρόμος σπίτι".split(),
}


def sentence(r: random.Random, lang: str, n: int) -> str:
    return " ".join(r.choice(WORDS[lang]) + r.choice(["", "", r.choice("abcdefgh") * 2]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in three languages, copies, near copies, odd rows, and extra columns with clashing names."""
    r = random.Random(4)
    rows = [(i, sentence(r, lang := r.choice(list(WORDS)), r.randint(60, 200)), lang, f"s{i % 4}") for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2], "s1") for i in range(10)]
    rows += [(300 + i, rows[i + 20][1] + " one more", rows[i + 20][2], None) for i in range(10)]
    rows += [(400, None, "en", "s0"), (401, "", None, "s0"), (402, " \n\t ", "en", None), (403, "12 34 !!", None, "s9"), (404, "x", None, "s2")]
    rows += [(405, "wort " * 30_000, "de", "s3"), rows[0], rows[0]]
    return spark.createDataFrame([(*row, 0, "clash", 0.5) for row in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_the_pattern():
    texts = ["a  b\tc d\n", "", None, "Ä B\x0bc", "\x1fx "]
    (w,) = words(pa.array(texts))
    found = [bytes(w.data[a:b]).decode() for a, b in zip(w.start, w.end, strict=True)]
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    assert found == [m for t in texts for m in re.findall(r"[^\x20\x09-\x0D]+", fold(t))]


def test_duplicate_classes_match_brute_force(spark, docs, empty):
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    sets = {}
    for row in docs.collect():
        w = (row.text or "").split()
        if w:
            sets[row.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    assert got.keys() == {r.doc_id for r in docs.collect()}
    for a, x in sets.items():
        near = [b for b, y in sets.items() if len(x & y) >= 0.8 * len(x | y)]
        assert got[a] == min(near)
    assert got[400] == 400 and got[401] == 401
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_shingle_frequencies_are_exact(spark):
    rows = [(f"one two three four five w{i}" + " six seven eight nine ten" * (i % 8 == 0),) for i in range(64)]
    keys, share = near_duplicates.frequent_shingles(spark.createDataFrame(rows, "text string").repartition(32))
    (w,) = words(pa.array(["one two three four five", "six seven eight nine ten"]))
    found = dict(zip(keys.tolist(), share.tolist(), strict=True))
    assert [found.get(k) for k in near_duplicates.shingles(w)[0].tolist()] == [1, 1 / 8]


def test_small_partitions_fill_few_bins(spark):
    rows = [(" ".join(f"w{i}-{k}" for k in range(40)),) for i in range(4000)]
    texts = spark.createDataFrame(rows, "text string").repartition(40)
    assert near_duplicates.full_bins(texts, len(rows)).sum() < 1000  # of 144,000 shingles, none frequent


def test_links_that_samples_miss_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAST_AGREEMENT", 2)  # no two texts agree in so many samples
    r, rows = random.Random(8), []
    for i in range(0, 120, 3):  # a text, one that is just near enough, and one that is not
        base = [f"w{i}-{k}" for k in range(104)]
        near, far = list(base), list(base)
        for k in r.sample(range(5, 95, 10), 2):
            near[k] = far[k] = "other"
        far[50:70] = [f"v{i}-{k}" for k in range(20)]
        rows += [(i, " ".join(base)), (i + 1, " ".join(near)), (i + 2, " ".join(far))]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {i: i - (i % 3 == 1) for i in range(120)}


def test_texts_with_a_common_passage_are_not_listed_in_pairs(spark, monkeypatch):
    counts, kept = [], near_duplicates.checkpointed
    monkeypatch.setattr(near_duplicates, "checkpointed", lambda df: counts.append((df := kept(df)).count()) or df)
    passage = [f"w{k}" for k in range(34)]
    rows = [(i, " ".join(passage + [f"v{i}-{k}" for k in range(6)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = docs.selectExpr("doc_id as node", "doc_id as low")
    assert near_duplicates.missed_links(docs, classes, near_duplicates.frequent_shingles(docs), 0.8).count() == 0
    assert max(counts) <= 400 * 36  # all shingles of the texts; there are 79,800 pairs


def test_shingles_are_packed_for_the_comparison_with_other_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 50)  # several tasks
    rows = [(i, i - i % 2, " ".join(f"w{i // 4 if i < 40 else i}-{k}" for k in range(60))) for i in range(400)]
    texts = spark.createDataFrame(rows, "node long, low long, text string").coalesce(2)
    frequent, packed = near_duplicates.frequent_shingles(texts), []
    grouped = type(texts).groupBy
    monkeypatch.setattr(type(texts), "groupBy", lambda df, *by: (by == ("part",) and packed.append(df.count())) or grouped(df, *by))
    near = near_duplicates.near_other_classes(texts, near_duplicates.rarest(frequent, 0.8), len(rows))
    assert {tuple(r) for r in near.collect()} == {(i, i - i % 2) for i in range(40)}  # four copies each, in two classes
    assert packed == [2 * 8]  # a row for each task of both sides, not for each of 5,000 shingles


def test_large_group_of_near_copies_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 40)  # the group is split among tasks
    base = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join(base[:-1] + [f"end{i}"])) for i in range(300)]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in classes.collect()} == {0}


def test_edited_versions_in_a_split_group_are_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP", 40)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 4)
    r, base = random.Random(5), [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 101):  # a version near the base, and a version of that one which is not
        places, text = r.sample(range(5, 195, 10), 6), list(base)
        for version in (0, 1):
            for k in places[3 * version : 3 * version + 3]:
                text[k] = f"v{i}-{k}"
            rows.append((i + 1000 * version, " ".join(text)))
    classes = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in classes.collect()} == {0}


def test_languages_of_held_out_texts(docs, empty):
    model = language.fit(docs.where("doc_id % 3 > 0"))
    rows = language.identify_languages(docs, model, spans=True).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in rows if r.doc_id < 400)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (400, 401, 402, 403)} == dict.fromkeys((400, 401, 402, 403), "und")
    mixed = docs.sparkSession.createDataFrame([(1, " ".join(WORDS["en"] * 3 + WORDS["de"] * 2))], "doc_id long, text string")
    (row,) = language.identify_languages(mixed, model, spans=True).collect()
    assert row.lang_pred == "en" and [s.lang for s in row.spans] == ["en", "de"]
    assert language.identify_languages(empty, language.fit(empty)).count() == 0


def test_languages_in_less_common_scripts(spark):
    # Made-up words in the letters of each language.
    letters = {"am": "ሀለመሰረበተነአከወዘየደገ", "km": "កខគឃងចឆជឈញដ", "my": "ကခဂဃငစဆဇဈည", "lo": "ກຂຄງຈສຊຍດຕ", "bo": "ཀཁགངཅཆཇཉཏཐ", "ff": "𞤢𞤣𞤤𞤥𞤦𞤧𞤨", "en": "abcdefgh"}
    r = random.Random(6)
    rows = [(i, lang, " ".join("".join(r.choices(letters[lang], k=4)) for _ in range(30))) for i, lang in enumerate(list(letters) * 12)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit(frame.where("doc_id < 60"))
    found = {x.doc_id: (x.lang_pred, x.score) for x in language.identify_languages(frame, model).collect()}
    assert found == {i: (lang, 1.0) for i, lang, _ in rows}
    assert language.keep_identified(frame, model, 0.3).count() == len(rows)


def test_mix_meets_its_targets(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.with_copies(sized).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(min(total, 3 * total))
    for source, target in targets.items():
        mine = [r for r in rows if r.source == source]
        assert target <= 3 * sum(r["size"] for r in mine) + 1e-6
        assert abs(sum(r["size"] * r.copies for r in mine) - target) <= max(r["size"] for r in mine)
        assert all(r.copies <= 3 for r in mine)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_pieces_decode_to_every_text(docs, empty):
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoded = pieces.encode(docs, vocabulary, check=True)
    assert encoded.where("NOT round_trip").count() == 0
    decoded = {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()}
    assert decoded == {r.doc_id: r.text for r in docs.collect()}
    assert pieces.encode(empty, vocabulary).count() == 0


def test_pieces_score_best():
    v = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    score = {bytes(v.data[v.offsets[i] : v.offsets[i + 1]]): s for i, s in zip(v.ids, v.scores, strict=True)}
    score_of = dict(zip(v.ids.tolist(), v.scores.tolist(), strict=True))
    for text in ["internationally", "größer", "xqzjk", "naïve \U0001f600", "a\nb"]:
        data = b" " + text.encode()
        best = [0.0] + [-math.inf] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(end):
                found = score.get(data[start:end], pieces.BYTE_SCORE if end - start == 1 else -math.inf)
                best[end] = max(best[end], best[start] + found)
        ((_, ids, _),) = pieces.encode_texts(v, pa.array([text]))
        assert sum(score_of.get(i, pieces.BYTE_SCORE) for i in ids.tolist()) == pytest.approx(best[-1])


def test_language_model_counts_exactly(docs, empty):
    training = docs.where("doc_id % 2 = 0")
    rows = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [None]
    counts = Counter(w for r in training.collect() for w in fold(r.text))
    total = sum(counts.values())
    for r in docs.distinct().collect():
        tokens, got = fold(r.text), rows[r.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert got.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens))
        assert got.score < 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert language_model.score_texts(empty, empty).count() == 0
    assert language_model.score_texts(docs, empty).where("n_known = 0").count() == docs.count()


def test_successors_match_binary_search():
    r = np.random.default_rng(2)
    for size, limit in ((0, 1), (1, 9), (500, 600), (5000, 2**63)):
        values = np.unique(r.integers(0, limit, size, dtype=np.uint64))
        asked = np.concatenate([values, r.integers(0, limit, 300, dtype=np.uint64)])
        at, equal = EliasFano.of(values).successor(asked)
        assert (at == np.searchsorted(values, asked)).all() and (equal == np.isin(asked, values)).all()


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(10, 16))
    rows = [(i, (centres[i % 10] + r.normal(size=16) * 0.4).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(9)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for row in neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).collect():
        got.setdefault(row.query_id, {})[row.rank] = row.vec_id
    ids, vectors = np.array([i for i, _ in rows[:609]]), np.array([v for _, v in rows[:609]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        scores = np.round(vectors @ vectors[np.flatnonzero(ids == q)[0]], 12)
        order = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != q][:5]
        hits += len(set(order) & set(found.values()))
        assert sorted(found) == [1, 2, 3, 4, 5]
    assert len(got) == 13 and hits >= 0.9 * 5 * len(got)
    assert [got[0][k] for k in range(1, 6)] == [600, 601, 602, 603, 604]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_quality_measures(spark, docs, empty):
    lines = "one two\none two\n\none  two\n a$b | c"
    repeats = "a b c d a b c e " * 30
    rows = [(1000, lines), (1001, repeats), (1002, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    got = {r.doc_id: r for r in quality.quality_rules(docs.select("doc_id", "text", "lang").unionByName(odd)).collect()}
    assert (got[1000].n_words, got[1000].word_chars, got[1000].n_symbols, got[1000].n_dup_lines, got[1000].n_repeat_words) == (9, 23, 2, 1, 6)
    assert got[1001].n_repeat_words == got[1001].n_words == 240 and got[1001].base_failed
    assert got[1002].n_words == 0 and not got[1002].kept
    assert got[405].base_failed and all(got[i].kept for i in range(150))
    assert quality.quality_rules(empty).count() == 0


def test_rare_words_count_in_the_references(spark):
    rows = [(" ".join(f"w{k}" for k in range(i, i + 1500)), "en") for i in range(0, 3000, 500)]
    counted = quality.count_references(spark.createDataFrame(rows, "text string, lang string")).where("kind = 1").collect()
    expected = Counter(word for text, _ in rows for word in text.split())
    assert Counter(r.n for r in counted) == Counter(expected.values())


def test_personal_data_spans(spark, empty):
    texts = [
        "mail a.b@x-y.example.org, or @nobody; c@d@e.fr",
        "at 10.0.0.255 not 10.0.0.256 nor 1.2.3",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "é +49 (30) 1234-5678 end +1",
        None,
        "",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in disclosure.find_personal_data(frame).collect()}
    assert found == {
        0: [("email", "a.b@x-y.example.org"), ("email", "d@e.fr")],
        1: [("ip", "10.0.0.255")],
        2: [("card", "4111 1111 1111 1111")],
        3: [("phone", "+49 (30) 1234-5678")],
        4: [],
        5: [],
    }
    assert disclosure.find_personal_data(empty).count() == 0


def test_terms_that_reveal_an_entity_go(spark):
    r = random.Random(1)
    rows = [(i, f"{sentence(r, 'en', 20)} helpdesk u{i}@example.org {sentence(r, 'en', 20)}") for i in range(20)]
    rows += [(100 + i, sentence(r, "en", 40)) for i in range(200)]
    clean = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 20").collect()
    assert len(clean) == 20
    assert all("<email>" in c.text and "helpdesk" not in c.text and " the " in c.text + " the " for c in clean)


def test_secret_scan_learns_from_patterns(spark, empty):
    r = random.Random(2)
    token = lambda chars, n: "".join(r.choice(chars) for _ in range(n))
    rows = [(i, f"{sentence(r, 'en', 9)} key {token('0123456789abcdef', 40)} {sentence(r, 'en', 5)}") for i in range(150)]
    rows += [(200 + i, f"{sentence(r, 'en', 9)} {token('123456789', 16)} mail1-archive-{i}.example") for i in range(150)]
    rows += [(900, 'Password = "hunter22" x'), (901, None), (902, "AKIA" + "A1" * 8), (903, "token: abc")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = secrets.train(*secrets.labelled_findings(frame))
    found = {x.doc_id: [(s.kind, s.start, s.end) for s in x.spans] for x in secrets.scan_secrets(frame, model).collect()}
    assert all(found[i][0][0] == "hex" for i in range(150)) and not any(found[200 + i] for i in range(150))
    assert found[900] == [("assign", 0, 20)] and found[901] == [] and found[902] == [("access", 0, 20)] and found[903] == []
    assert secrets.scan_secrets(empty, model).count() == 0
    assert replaced("ab secret cd", [("hex", 3, 9), ("assign", 5, 9)]) == "ab <hex> cd"


def test_secret_threshold_keeps_the_demanded_recall():
    # Made-up keys; a fifth of the secrets look like other findings, so that only a low threshold finds them.
    r = random.Random(7)
    run = lambda chars: "".join(r.choices(chars, k=40))
    rows = [(run("0123456789abcdef"), 1) for _ in range(800)] + [(run("GHJKLMNP123"), 1) for _ in range(200)]
    rows += [(run("GHJKLMNP123"), 0) for _ in range(400)] + [(run("stuvwxyz789"), 0) for _ in range(2000)]
    found, labels = [secrets.pieces(text, 0, 40)[0] for text, _ in rows], np.array([label for _, label in rows])
    model = secrets.train(found, labels)
    passed = model.score(found) >= model.threshold
    assert passed[labels == 1].mean() >= 0.95 and model.recall >= 0.98
    assert passed[-2000:].mean() < 0.05
    assert model.score(found).mean() == pytest.approx(labels.mean(), abs=0.05)  # scores are probabilities


def test_toxicity_of_held_out_texts(spark, empty):
    r = random.Random(3)
    insult = ["blorg", "blorgy", "unblorg"]
    texts, labels = [], []
    for i in range(400):
        text = sentence(r, "en", r.randint(20, 300)).split()
        if i % 3 == 0:
            for _ in range(1 + len(text) // 60):
                text[r.randrange(len(text))] = r.choice(insult)
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts[:300], np.array(labels[:300]))
    frame = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    got = {x.doc_id: x for x in toxicity.score_toxicity(frame, model).collect()}
    assert sum(got[i].predicted == labels[i] for i in range(300, 400)) >= 95
    assert got[900].score == got[901].score == 0
    assert toxicity.score_toxicity(empty, model).count() == 0
