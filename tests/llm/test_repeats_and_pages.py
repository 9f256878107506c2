"""Runs and manifests against brute force, page texts against pages with known articles."""
from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle, word_runs
from orderlens.llm.main_text import main_text, main_texts

#: A made-up page with everything that is not the article.
PAGE = """<!DOCTYPE html><html class="with-sidebar"><head><title>Site</title><style>p{}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div id="cookie-banner">We use cookies on this very long notice that reads almost like a sentence of its own.</div>
<div class="columns"><article><header><h1>Salt &amp; water</h1></header>
<p>The <b>first</b>
   paragraph is   long enough to count as text, &eacute;v&#233;n so.<br>It goes on here.
<p>Short.<div class="ad">Buy this now, it is cheap and it will never be as cheap again, we promise.</div>
<ul><li>A point of some length in a list<li>Another point</ul><form>Your mail <input></form>
<script>document.write("<p>not text</p>")</script>
<section class="comments"><p>A reader writes a long comment that says very little about the article itself.</section></article>
<aside><p>About the author, who has written a great many articles like this one.</aside></div>
<footer>&copy; nobody</footer></body></html>"""


def by_definition(words, least=6, periods=4):
    runs = {}
    for period in range(1, len(words)):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(least, periods * period):
                runs.setdefault((start, i - start), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    rng = random.Random(5)
    for _ in range(3000):
        words, letters = [], rng.choice([1, 2, 3, 6])
        while len(words) < 60:
            words += [str(rng.randrange(letters)) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
        runs = word_runs.periodic_runs(words)
        assert runs == by_definition(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert word_runs.without_repeats(words, runs) == [w for i, w in enumerate(words) if i not in repeated]


def test_runs_of_a_very_long_text():
    assert word_runs.periodic_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert word_runs.periodic_runs(["a", "b", "c"] * 30_000 + ["d"]) == [(0, 90_000, 3)]


def test_run_digests_of_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "x x  x\tx x x"), (3, "x x  x\tx x x"), (4, "a a"), (None, "b")])
    rows = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    assert rows[1][1:] == rows[2][1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert rows[3][1:6] == (1, 0, 6, 1, 6000) and rows[3].collapsed_sha256 == sha256(b"x").hexdigest()
    assert rows[3].runs_sha256 == sha256(b"0,6,1\n").hexdigest()
    assert rows[4].collapsed_sha256 == sha256("a a".encode()).hexdigest() and None in rows
    assert word_runs.run_digests(docs.limit(0)).count() == 0


def test_main_text_of_a_page():
    assert main_text(PAGE).split("\n") == [
        "Salt & water", "The first paragraph is long enough to count as text, évén so. It goes on here.", "Short.",
        "A point of some length in a list", "Another point"]


def test_main_text_without_an_article_element():
    links = "".join(f"<a href=/{i}>Page {i}</a> " for i in range(9))
    body = "<h1>Title</h1>" + "<p>Some sentences that belong to the text of this page.</p>" * 4 + "<p>End.</p>"
    page = f"<body><div>{links}</div><div class=x><div>{body}</div></div><div>{links}</div>"
    assert main_text(page) == "\n".join(["Title", *["Some sentences that belong to the text of this page."] * 4, "End."])


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain text", "<p>", "<div><p>a<div>b", "</div></p>x < y<", "<!-- c", "<b>" * 5000 + "deep",
             "<article><p>" + "word " * 300_000]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    texts = [r.text for r in df.coalesce(1).select(main_texts("html").alias("text")).collect()]
    assert texts[:6] == ["", "", "plain text", "", "a\nb", "x < y<"] and texts[7] == "deep"
    assert len(texts[8]) == 5 * 300_000 - 1
    assert df.limit(0).select(main_texts("html")).count() == 0


def tree_by_definition(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([merkle.parent(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_equals_one_tree_for_any_size_of_block(spark, levels):
    sizes = {None: 1, "": 9, "de": 70, "en": 530}
    leaves = [(i, lang, merkle.parent([f"{lang}{i}"]), "f" * 64 if i % 7 == 3 else None)
              for lang, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(leaves, "doc_id long, lang string, leaf string, found string")
    rows = merkle.proofs(spark, table, levels).collect()
    trees = {lang: tree_by_definition([leaf for _, other, leaf, _ in leaves if other == lang]) for lang in sizes}
    root = tree_by_definition([tree[-1][0] for tree in trees.values()])[-1][0]
    expected = {leaf: tree[-1][0] for tree in trees.values() for leaf in tree[0]}
    assert {r.leaf: r.subroot for r in rows} == expected and len(rows) == len(leaves) and {r.root for r in rows} == {root}
    changed = {leaf for _, _, leaf, found in leaves if found}
    assert {r.leaf for r in rows if not r.verified} == changed == {r.leaf for r in rows if r.copied}
    # A version's root is that of a tree built anew with the changed leaf.
    one = next(r for r in rows if r.leaf in changed and r.leaf in trees["en"][0])
    nodes = ["f" * 64 if leaf == one.leaf else leaf for leaf in trees["en"][0]]
    again = [tree_by_definition(nodes)[-1][0] if lang == "en" else tree[-1][0] for lang, tree in trees.items()]
    assert tree_by_definition(again)[-1][0] == one.folded_root


def test_manifest_of_odd_rows(spark, documents):
    rows = [(None, None), (2, ""), (2, ""), (1, "A"), (3, "x" * 1_000_000)]
    docs = documents(rows).withColumn("found_text", F.lower("text"))
    found = merkle.verified_documents(spark, docs).collect()
    assert len(found) == 5 and {r.doc_id for r in found if not r.verified} == {1}
    assert next(r.leaf for r in found if r.doc_id == 1) == sha256(b"1:13:web2:en1:11:A").hexdigest()
    assert next(r.leaf for r in found if r.doc_id is None) == sha256(b"-3:web2:en--").hexdigest()
    assert merkle.verified_documents(spark, docs.limit(0)).count() == 0
