"""Fingerprints, classifiers and language models: brute force where there is one, else held-out accuracy."""
from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm import language_id, quality, queries, syncmers, toxicity
from orderlens.llm.labelled import fold, labelled_sample, labelled_texts
from orderlens.llm.text_arrays import code_points, words_of

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ra", "se", "ti", "vo", "nu"]


def sentence(rng: random.Random, words: int, extra: tuple[str, ...] = ()) -> str:
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)]
    for word in extra:
        out.insert(rng.randrange(len(out)), word)
    return " ".join(out) + "."


def test_words_of_mixed_scripts():
    texts = ["It is_so 12", "", "IT", "日本語x", "éa É"]
    words = words_of(texts)
    assert np.diff(words.first).tolist() == [3, 0, 1, 4, 2]
    assert words.hashes[0] == words.hashes[3] and len(set(words.hashes.tolist())) == 9


def test_closed_syncmers_by_definition():
    text = sentence(random.Random(3), 60)
    codes, _ = code_points([text])
    at, _ = syncmers.closed_syncmers(codes, 12, 5)
    inner = syncmers._runs_hashed(codes, 5)
    expected = [i for i in range(len(text) - 11) if min(inner[i:i + 8]) in (inner[i], inner[i + 7])]
    assert at.tolist() == expected
    # The same passage has the same anchors in another place, and no long stretch is without one.
    moved, _ = syncmers.closed_syncmers(code_points(["other " + text])[0], 12, 5)
    assert set(at + 6) <= set(moved) and np.diff(at).max() <= 12 - 5


def test_fingerprint_likeness(spark):
    text = sentence(random.Random(1), 400)
    changed = text[:len(text) * 3 // 4] + sentence(random.Random(2), 400)[:len(text) // 4]
    rows = [(text, text), (text, changed), (text, sentence(random.Random(5), 400)), (None, ""), ("", "a"),
            ("a short text of few words", "a short text of few zzzzz")]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    got = [r[0] for r in df.select(syncmers.fingerprint_likeness(syncmers.fingerprint("a"), syncmers.fingerprint("b"))).collect()]
    assert got[0] == 1 and 0.45 < got[1] < 0.75 and got[2] < 0.05 and got[3] == 1 and got[4] == 0 and 0.3 < got[5] < 1


def test_likeness_of_a_short_and_a_longer_text():
    text = sentence(random.Random(8), 60)
    for length, least in ((79, 0.6), (60, 0.4)):
        one, other, unrelated = syncmers.fingerprints([text[:100], text[:length], text[150:150 + length]])
        assert least < syncmers.likeness(one, other) < 1 and syncmers.likeness(one, unrelated) < 0.2


@pytest.fixture(scope="module")
def toxic_rows():
    """Made-up texts; three invented words stand for insults."""
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.randint(20, 120), tuple(rng.choices(("grumpo", "zlatch", "fnord"), k=3)) if i % 4 == 0 else ()),
             int(i % 4 == 0)) for i in range(1200)]
    return rows


def test_toxicity_on_held_out_texts(spark, toxic_rows):
    train = spark.createDataFrame([(t, y) for _, t, y in toxic_rows[:900]], "text string, label int")
    model = toxicity.fit_toxicity(spark, train)
    held_out = spark.createDataFrame([(t, y) for _, t, y in toxic_rows[900:]] + [(None, 0), ("", 0), ("?", 0)], "text string, label int")
    rows = held_out.select("label", toxicity.toxicity_score(model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.5) == r.label for r in rows]) > 0.98


def test_toxicity_counts_all_labelled_texts(spark, documents):
    docs = documents([(i, f"one two {'three' if i % 2 else 'four'} {i}") for i in range(21_000)] + [(21_000, None), (21_001, "")])
    labels = docs.select("doc_id", (docs["doc_id"] % 2).cast("int").alias("toxic"))
    texts = labelled_texts(docs, labels, "toxic")
    assert texts.count() == 21_000
    counts = toxicity._counts(spark, texts.union(texts))
    # Copies add nothing. Each number follows one of two words, which both follow "two".
    found = {(r.before == toxicity.ANY, r.word == toxicity.ANY, r.toxic, r.ordinary)
             for r in counts.filter("toxic + ordinary > 2").collect()}
    assert found == {(False, False, 10_500, 0), (False, False, 0, 10_500), (False, True, 10_500, 0), (False, True, 0, 10_500),
                     (False, True, 10_500, 10_500)}


def test_toxicity_without_one_class(spark):
    for labels, expected in (([1, 1], 1), ([0], 0), ([], 0)):
        model = toxicity.fit_toxicity(spark, spark.createDataFrame([("a b", y) for y in labels], "text string, label int"))
        assert round(toxicity.evidence(model, ["a"])[0].sum()) == 0
        score = spark.createDataFrame([("a",)], "text string").select(toxicity.toxicity_score(model)).first()[0]
        assert round(score) == expected


def test_quality_on_held_out_texts(spark):
    rng = random.Random(11)

    def noisy(text):
        return " | ".join(w + rng.choice(("%%%", "###", "$$$")) for w in text.split()) if rng.random() < 0.5 else text.upper()

    rows = [(t if i % 3 else noisy(t), len(t), int(i % 3 > 0)) for i, t in ((i, sentence(rng, rng.randint(10, 90))) for i in range(900))]
    schema = "text string, size long, label int"
    model = quality.fit_quality(spark.createDataFrame(rows[:700], schema))
    texts = [r[0] for r in rows[700:]] + ["", "?"]
    scores = quality.quality_scores(model, texts, np.array([len(t) for t in texts], float))
    assert ((0 <= scores) & (scores <= 1)).all()
    assert np.mean((scores[:200] >= 0.3) == np.array([r[2] for r in rows[700:]])) > 0.97


def test_quality_sums_over_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(0.1, rng.normal(0, 0.1, quality.FEATURES), rng.normal(0, 0.1, (quality.FEATURES, 3)))
    texts = ["Some words, and some more WORDS 12.", ""]
    rows, columns, values = quality.features(texts, np.array([35.0, 0.0]))
    for text, score in enumerate(quality.quality_scores(model, texts, np.array([35.0, 0.0]))):
        own = list(zip(columns[rows == text], values[rows == text]))
        raw = model.intercept + sum(model.linear[c] * v for c, v in own)
        raw += sum(model.factors[a] @ model.factors[b] * v * w for i, (a, v) in enumerate(own) for b, w in own[:i])
        assert score == pytest.approx(1 / (1 + np.exp(-raw)))


def test_labelled_sample_is_bounded(spark, documents):
    docs = documents([(i, f"text {i % 40}") for i in range(100)] + [(200, None), (201, "")])
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(100)] + [(200, 1, 1), (300, 0, 0), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    sample = labelled_sample(docs, labels, "quality", 30).collect()
    assert 0 < len(sample) <= 40 and {r.label for r in sample} == {0, 1}
    assert labelled_sample(docs, labels, "toxic", 30).count() == 0
    assert spark.createDataFrame([(None,), (7,)], "doc_id long").select(fold(5)).collect()[0][0] == 0


LANGUAGES = {"one": ["sha", "blo", "wick", "ther"], "two": ["ñora", "cion", "elo", "quia"], "три": ["что", "пере", "ова", "ник"]}


def speech(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=2)) for _ in range(words))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [(speech(rng, lang, 30), lang) for lang in LANGUAGES for _ in range(30)] + [(None, "one"), ("x", None), ("", "two")]
    return language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_language_spans(language_model):
    rng = random.Random(5)
    first, second, third = (speech(rng, lang, n) for lang, n in (("two", 12), ("one", 30), ("три", 9)))
    text = f"{first}. {second}; {third}"
    lang, score, spans = language_id.detect(language_model, [text])[0]
    assert lang == "one" and 0.4 < score < 0.9
    assert [(text[s["start"]:s["end"]], s["lang"]) for s in spans] == [(first, "two"), (second, "one"), (third, "три")]


def test_language_of_odd_texts(spark, language_model):
    df = spark.createDataFrame([(None,), ("",), ("12 !",), ("shablo 12",), ("что",)], "text string").coalesce(1)
    assert [r[0].lang for r in df.select(language_id.language(language_model)).collect()] == ["und", "und", "und", "one", "три"]
    none = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert language_id.detect(none, ["some text"]) == [("und", 0.0, [])]


def test_best_path_by_brute_force():
    from itertools import product
    rng = np.random.default_rng(4)
    scores, first = rng.normal(0, 3, (11, 3)), np.array([0, 5, 5, 11])
    path = language_id.best_paths(scores, first, 2.5)
    for low, high in ((0, 5), (5, 11)):
        def worth(p):
            return sum(scores[low + i, x] for i, x in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert worth(path[low:high]) == pytest.approx(max(map(worth, product(range(3), repeat=high - low))))


def test_queries_score_every_document(spark, small_dir):
    for query, columns in ((queries.document_toxicity, {"score", "predicted"}), (queries.document_languages, {"lang_pred", "score"})):
        df = query(spark, small_dir)
        assert columns | {"doc_id", "held_out"} <= set(df.columns)
        assert df.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
