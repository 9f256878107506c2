"""Exact and near duplicates against brute force, and connected components against a union-find."""
from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import exact_dedup, near_dedup
from orderlens.llm.components import connected_components
from orderlens.llm.tables import likely_members

WORDS = [a + b for a in ("ta", "ko", "mi", "re", "su", "lo", "ne", "vi") for b in ("na", "rt", "li", "sk", "om", "ex", "du", "pa")]


def prose(seed: int | str, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    rng, out = random.Random(seed), list(words)
    for at in rng.sample(range(len(out)), changes):
        out[at] = f"new{rng.random()}"
    return out


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_exact_groups_match_brute_force(spark, documents):
    rows = [(5, "same"), (9, "same"), (2, "Same"), (7, None), (8, ""), (1, "x" * 50_000), (3, "x" * 50_000), (4, "same ")]
    rows += [(100 + i, "hot") for i in range(60)]
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(spark, documents(rows), bucket_entries=2).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        group = [i for i, t in rows if (t or "") == (text or "")]
        row = found[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_different_texts_under_one_id_all_stay(spark, documents):
    docs = documents([(1, "a"), (1, "b"), (1, "b"), (0, "b"), (None, "a")])
    kept = exact_dedup.drop_copies(spark, docs)
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "a"), (1, "a"), (1, "b")]


def test_overfull_buckets_are_split(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(400)])
    index, _ = exact_dedup.build_index(spark, exact_dedup.entries(docs), bucket_entries=50)
    held = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(held) == 400 and len(held) >= 8 and max(held) <= 50


def test_dropping_copies_keeps_one_row_and_all_columns(spark, documents):
    docs = documents([(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (None, "a")])
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(2, "a"), (3, None), (4, "b"), (None, "a")]


def test_near_classes_match_brute_force(spark, documents):
    base = [prose(i, 60 + 10 * i) for i in range(12)]
    texts = {i: " ".join(b) for i, b in enumerate(base)}
    for i in range(80):
        of = base[i % 12]
        texts[100 + i] = " ".join(edited(of, i, 1 + i % 4))
    texts |= {300: texts[3], 301: texts[3].upper() + "!", 302: "", 303: None, 304: "?!", 305: "one two", 306: "One, two."}
    # A long text that repeats one line: its shingles count as often as they occur.
    texts |= {310: "a line that comes again and again. " * 40, 311: "a line that comes again and again. " * 20}
    ids = list(texts)
    units, bounds, keys = near_dedup.shingle_units([texts[i] or "" for i in ids])
    bags = [Counter(units[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    links = []
    for a in range(len(ids)):
        for b in range(a):
            both = (bags[a] & bags[b]).total()
            every = (bags[a] | bags[b]).total()
            if keys[a] == keys[b] or every and both / every >= 0.8:
                links.append((ids[a], ids[b]))
    found = near_dedup.near_duplicates(spark, documents(list(texts.items()))).collect()
    assert {r.doc_id: r.class_id for r in found} == union_find(ids, links)
    kept = near_dedup.drop_near_duplicates(spark, documents(list(texts.items())))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(union_find(ids, links).values()))


def test_similar_members_of_a_template_family_are_linked(spark, documents):
    """Texts from one template lie just under the limit to each other, and pairs of them just over it."""
    template, texts = prose(1, 385), {}
    for i in range(120):
        common = prose(1000 + i // 2, 16) if i < 80 else []
        texts[i] = " ".join(template + common + prose(2000 + i, 58 - len(common)))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, documents(list(texts.items()))).collect()}
    assert found == {i: i - i % 2 if i < 80 else i for i in texts}


def test_a_similar_pair_is_linked_whatever_else_its_members_share(spark, documents):
    """Each rare shingle that 1 and 2 have in common is also in a text that shares more with others, but is similar to none."""
    template, second = prose("template", 1000), prose("second", 80)
    texts = {0: template + prose("centre", 300), 3: template + prose("short", 52),
             4: template + second + prose("left", 80) + prose("right", 80)}
    texts |= {i: template + second + prose(f"own {i}", 120) for i in (1, 2)}
    texts |= {5 + i: template + prose(side, 80) + prose(f"rest {i}", 160) for i, side in enumerate(("left", "right"))}
    docs = documents([(i, " ".join(words)) for i, words in texts.items()])
    pairs = spark.createDataFrame([(0, i) for i in texts if i], "centre long, doc_id long")
    compared = near_dedup.compared_pairs(spark, docs, pairs).persist()
    assert compared.filter("similarity >= 0.8").isEmpty()
    classes = spark.createDataFrame([], "node long, component long")
    members = near_dedup.undecided_members(spark, compared, classes)
    found = near_dedup.joined_classes(spark, docs, members, classes).collect()
    assert {r.node: r.component for r in found} == {1: 1, 2: 1}


@pytest.mark.parametrize("block_shingles", [1 << 19, 700])
def test_members_are_compared_over_all_blocks(spark, documents, block_shingles):
    """Ten pairs of similar texts that are all unlike their common centre."""
    texts = {i: " ".join(prose(1, 60) + prose(100 + i // 2, 80) + prose(1000 + i, 5)) for i in range(20)}
    docs = documents([(99, " ".join(prose(1, 60))), *texts.items()])
    compared = spark.createDataFrame([(99, i, 0.4, 141) for i in texts], "centre long, doc_id long, similarity double, size int")
    classes = spark.createDataFrame([], "node long, component long")
    members = near_dedup.undecided_members(spark, compared, classes, block_shingles=block_shingles)
    assert members.select("asking", "asked").distinct().count() == (1 if block_shingles > 10_000 else 25)
    found = near_dedup.joined_classes(spark, docs, members, classes).collect()
    assert {r.node: r.component for r in found} == {i: i - i % 2 for i in texts}


def test_filter_before_a_join_loses_no_member(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "doc_id")
    members = rows.filter("doc_id % 7 = 0")
    passed = {r.doc_id for r in likely_members(spark, rows, members, "doc_id").collect()}
    wanted = {i for i in range(-20_000, 20_000) if i % 7 == 0}
    assert wanted <= passed and len(passed - wanted) < 100
    assert likely_members(spark, rows, members.filter("false"), "doc_id").count() == 0


def test_signatures_estimate_weighted_similarity():
    texts = [" ".join(prose(1, 400)), " ".join(edited(prose(1, 400), 2, 16))]
    units, bounds, _ = near_dedup.shingle_units(texts)
    one, other = (Counter(units[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    exact = (one & other).total() / (one | other).total()
    signature = near_dedup.dart_signatures(units, bounds, 2048)
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.05
    assert (near_dedup.dart_signatures(units[:bounds[1]], bounds[:2], 2048) == signature[:1]).all()


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = np.random.default_rng(seed)
    links = [tuple(map(int, x)) for x in rng.integers(0, 300, (200, 2))] + [(1000 + i, 1001 + i) for i in range(40)]
    links += [(2000, 2001 + i) for i in range(60)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: c for n, c in union_find({n for pair in links for n in pair}, links).items() if n in linked}


def test_empty_tables(spark, documents):
    empty = documents([(1, "a")]).filter("false")
    assert exact_dedup.duplicate_groups(spark, empty).count() == 0
    assert near_dedup.near_duplicates(spark, empty).count() == 0
    assert exact_dedup.drop_copies(spark, empty).columns == empty.columns
    assert near_dedup.drop_near_duplicates(spark, empty).count() == 0
