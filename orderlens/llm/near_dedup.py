"""Near duplicates by DartMinHash signatures, banded joins and an exact check.

A document is the bag of its five-word shingles, so a shingle that occurs twice weighs
two. Each unit of weight is a region at which darts are thrown: their ranks form a
random sequence that depends on the shingle alone, and each dart hits one coordinate of
the signature. The lowest-ranked dart of a coordinate names its shingle. Two documents
agree in a coordinate with the probability of their weighted Jaccard similarity. Darts
are thrown only as far as is needed to hit every coordinate, about k log k for any
length of text.

Four coordinates make a band. Documents that agree in a band are candidates, and each
is first compared with the band's centre, the member that shares most bands with others.
The exact similarity of each pair decides, and linked documents form classes. Members of
a band that are still in different classes may be similar to each other though not to
their centre. Those outside the centre's class are therefore compared with all members of
the same centre, block by block, by counting the shingles that each two have in common.
No row is made for a pair, and a task returns only which classes are one.

Texts are compared by their lower-case words. Texts of fewer than five words have their
words as the only shingle, and texts without words are alike only if identical. Null
counts as an empty text. Rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.tables import attach_groups, keep_ids, likely_members, stored
from orderlens.llm.text_arrays import groups_of_texts, mix, words_of

SHINGLE_WORDS, SIMILARITY = 5, 0.8

#: Bands of a signature and coordinates of a band: a pair at 0.8 shares a band in all but 3 of a million cases.
BANDS, BAND_WIDTH = 24, 4

#: Texts are cut into shingles in groups of about this many characters, which bounds a task's memory.
GROUP_CHARS = 1 << 17

#: Shingles of one block of members; a task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 19


def shingle_units(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's shingles as 64-bit hashes, the n-th occurrence of one with a hash of its own.

    Returns the hashes, where each text's begin (with the total at the end), and a key
    for each text that is equal for texts with the same words.
    """
    found = words_of(texts)
    count = np.diff(found.first)
    units = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    bounds = np.concatenate(([0], np.cumsum(units)))
    doc = np.repeat(np.arange(len(texts)), units)
    at = np.arange(len(doc)) - bounds[doc] + found.first[doc]
    hashes = np.zeros(len(doc), np.uint64)
    padded = np.append(found.hashes, np.zeros(words, np.uint64))
    for i in range(words):
        inside = at + i < found.first[doc + 1]
        hashes = mix(hashes + np.where(inside, padded[at + i], np.uint64(i + 1)))
    order = np.lexsort((hashes, doc))
    repeated = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1]))
    place = np.arange(len(order))
    occurrence = place - np.maximum.accumulate(np.where(repeated, 0, place))
    hashes[order] = np.where(occurrence > 0, mix(hashes[order] + occurrence.astype(np.uint64)), hashes[order])
    keys = [xxhash.xxh3_128_hexdigest(found.hashes[low:high].tobytes() if high > low
                                      else b"\0" + text.encode("utf-8", "surrogatepass"))
            for text, low, high in zip(texts, found.first, found.first[1:])]
    return hashes, bounds, keys


def dart_signatures(units: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates, a row for each text; coordinates of texts without units are 0."""
    weights = np.diff(bounds)
    signature = np.zeros((len(weights), size), np.uint64)
    todo, reach = np.flatnonzero(weights), np.log(size) + 3
    while len(todo):
        ends = np.cumsum(weights[todo])
        unit = np.arange(ends[-1]) - np.repeat(ends - weights[todo] - bounds[todo], weights[todo])
        text = np.repeat(np.arange(len(todo)), weights[todo])
        limit = (size * reach / weights[todo])[text]
        state, rank = units[unit], np.zeros(len(unit))
        cells, ranks, names = [], [], []
        while len(unit):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            near = rank <= limit
            unit, text, limit, state, rank = unit[near], text[near], limit[near], state[near], rank[near]
            cells.append(text * size + (mix(state) % np.uint64(size)).astype(np.int64))
            ranks.append(rank)
            names.append(units[unit])
        cell, rank, name = map(np.concatenate, (cells, ranks, names))
        lowest = np.full(len(todo) * size, np.inf)
        np.minimum.at(lowest, cell, rank)
        first = rank == lowest[cell]
        hit = np.zeros(len(lowest), np.uint64)
        hit[cell[first]] = name[first]
        full = np.isfinite(lowest).reshape(-1, size).all(axis=1)
        signature[todo[full]] = hit.reshape(-1, size)[full]
        todo, reach = todo[~full], reach * 2
    return signature


def band_hashes(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of each signature, different between bands."""
    parts = signature.reshape(len(signature), bands, -1)
    hashes = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(parts.shape[2]):
        hashes = mix(hashes + parts[:, :, i])
    return hashes.view(np.int64)


def sketches(docs: DataFrame, bands: int = BANDS, width: int = BAND_WIDTH) -> DataFrame:
    """(doc_id, words, bands): a key of the text's words, and its band hashes (none for a text without words)."""
    @F.pandas_udf("words string, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            keys, hashes = [], []
            for group in groups_of_texts(texts.fillna("").tolist(), GROUP_CHARS):
                units, bounds, own = shingle_units(group)
                keys += own
                hashes += [row if n else row[:0] for row, n in
                           zip(band_hashes(dart_signatures(units, bounds, bands * width), bands), np.diff(bounds))]
            yield pd.DataFrame({"words": keys, "bands": hashes})

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def each_shingles(texts: pd.Series) -> Iterator[np.ndarray]:
    """The units of one text after the other."""
    for group in groups_of_texts(texts.fillna("").tolist(), GROUP_CHARS):
        units, bounds, _ = shingle_units(group)
        yield from np.split(units, bounds[1:-1])


def compared_texts():
    """Function of two text columns: their weighted Jaccard similarity, and the number of the first text's shingles."""
    @F.pandas_udf("similarity double, size int")
    def compare(texts: pd.Series, others: pd.Series) -> pd.DataFrame:
        out = []
        for own, other in zip(each_shingles(texts), each_shingles(others)):
            both = int(np.isin(own, other, assume_unique=True).sum())
            out.append((both / max(1, len(own) + len(other) - both), len(own)))
        return pd.DataFrame(out, columns=["similarity", "size"])

    return compare


def candidate_pairs(spark: SparkSession, banded: DataFrame) -> DataFrame:
    """(centre, doc_id) of every band value that several documents share, from (doc_id, bands)."""
    rows = stored(spark, banded.select("doc_id", F.explode("bands").alias("band")), "band-rows")
    shared = stored(spark, rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "shared-bands")
    total = max(1, rows.count())
    members = stored(spark, attach_groups(rows, shared, ["band"], "n", total), "band-members")
    # The centre: the member with most company over all its bands, so that copies of one text meet at that text.
    company = members.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = (members.join(company, "doc_id").groupBy("band", "n")
               .agg(F.max(F.struct("company", -F.col("doc_id"))).alias("best"))
               .select("band", "n", (-F.col("best.col2")).alias("centre")))
    centres = stored(spark, centres, "band-centres")
    return (attach_groups(members.drop("n"), centres, ["band"], "n", total)
            .filter("centre != doc_id").select("centre", "doc_id").distinct())


def compared_pairs(spark: SparkSession, docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(centre, doc_id, similarity, size) of each pair, as ``compared_texts`` has them.

    Each text goes to its centres, where it meets the centre's own text. Texts outside
    all pairs are mostly sorted out where they are read.
    """
    members = pairs.union(pairs.select("centre", F.col("centre").alias("doc_id")).distinct())
    texts = likely_members(spark, docs.select("doc_id", "text"), members, "doc_id")
    placed = stored(spark, texts.join(members, "doc_id").select("centre", "doc_id", "text"), "candidate-texts")
    centres = placed.filter("doc_id = centre").select("centre", F.col("text").alias("other"))
    compared = placed.filter("doc_id != centre").join(centres, "centre")
    return compared.select("centre", "doc_id", compared_texts()("text", "other").alias("found")).select(
        "centre", "doc_id", "found.*")


def undecided_members(spark: SparkSession, compared: DataFrame, classes: DataFrame, similarity: float = SIMILARITY,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(centre, asking, asked, doc_id, class_id, asks, answers): the blocks in which members of a centre are compared.

    Members outside the centre's class ask, and all members answer. Each asking block meets
    each answering one. Members of the centre's class are left out if they are so near to it
    that nobody outside can be similar to them.
    """
    own = classes.toDF("doc_id", "class_id")
    middle = classes.toDF("centre", "centre_class")
    members = stored(spark, compared.join(own, "doc_id", "left").join(middle, "centre", "left").select(
        "centre", "doc_id", "similarity", "size", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("class_id", "doc_id") != F.coalesce("centre_class", "centre")).alias("asks")), "centre-members")
    blocks = lambda size: F.greatest(F.ceil(F.sum(size) / block_shingles), F.lit(1)).cast("int")
    centres = stored(spark, members.groupBy("centre").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("asks"), F.col("similarity"))).alias("nearest"),
        blocks(F.when(F.col("asks"), F.col("size"))).alias("asking_blocks"), blocks("size").alias("asked_blocks"))
        .filter("n > 1 and nearest is not null"), "open-centres")
    # Distances obey the triangle inequality, and two similar texts are at most 1 - similarity apart.
    near = F.col("similarity") <= F.col("nearest") + (1 - similarity + 1e-9)
    place = F.xxhash64("doc_id")
    placed = (attach_groups(members, centres, ["centre"], "n", max(1, members.count())).filter(F.col("asks") | near)
              .withColumn("own_asking", F.when(F.col("asks"), F.pmod(place, "asking_blocks").cast("int")))
              .withColumn("own_asked", F.pmod(place, "asked_blocks").cast("int")))
    answering = F.transform(F.sequence(F.lit(0), F.col("asking_blocks") - 1),
                            lambda i: F.struct(i.alias("asking"), F.col("own_asked").alias("asked")))
    asking = F.transform(F.sequence(F.lit(0), F.col("asked_blocks") - 1),
                         lambda i: F.struct(F.col("own_asking").alias("asking"), i.alias("asked")))
    met = placed.withColumn("met", F.explode(F.when(F.col("asks"), F.array_union(answering, asking)).otherwise(answering)))
    return stored(spark, met.select(
        "centre", "met.asking", "met.asked", "doc_id", "class_id",
        (F.col("asks") & (F.col("met.asking") == F.col("own_asking"))).alias("asks"),
        (F.col("met.asked") == F.col("own_asked")).alias("answers")), "undecided-members")


def same_classes(members: pd.DataFrame, similarity: float = SIMILARITY) -> pd.DataFrame:
    """(a, b) of classes that are one, as a member that asks is similar to one that answers; fewer rows than classes."""
    parts = list(each_shingles(members["text"]))
    size = np.array([len(part) for part in parts])
    answers, label = members["answers"].to_numpy(), members["class_id"].to_numpy().copy()
    # For each shingle, the answering members that have it.
    names, unit = np.unique(np.concatenate(parts), return_inverse=True)
    bounds, holder = np.concatenate(([0], np.cumsum(size))), np.repeat(np.arange(len(size)), size)
    held = np.flatnonzero(answers[holder])
    held = held[np.argsort(unit[held], kind="stable")]
    first, holder = np.searchsorted(unit[held], np.arange(len(names) + 1)), holder[held]
    for row in np.flatnonzero(members["asks"]):
        own = unit[bounds[row]:bounds[row + 1]]
        count = first[own + 1] - first[own]
        ends = np.cumsum(count)
        at = np.arange(count.sum()) + np.repeat(first[own] - ends + count, count)
        both = np.bincount(holder[at], minlength=len(size))
        linked = np.unique(label[(both / np.maximum(1, size[row] + size - both) >= similarity) & answers])
        if len(linked) and (len(linked) > 1 or linked[0] != label[row]):
            linked = np.append(linked, label[row])
            label[np.isin(label, linked)] = linked.min()
    found = pd.DataFrame({"a": members["class_id"].to_numpy(), "b": label})
    return found[found["a"] != found["b"]].drop_duplicates()


def joined_classes(spark: SparkSession, docs: DataFrame, members: DataFrame, classes: DataFrame,
                   similarity: float = SIMILARITY) -> DataFrame:
    """``classes`` (node, component) with those joined whose members are similar to each other though not to their centre."""
    texts = likely_members(spark, docs.select("doc_id", "text"), members, "doc_id").join(members, "doc_id")
    links = stored(spark, texts.groupBy("centre", "asking", "asked").applyInPandas(
        lambda rows: same_classes(rows, similarity), "a long, b long"), "same-classes")
    if links.isEmpty():
        return classes
    return connected_components(spark, links.union(classes))


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, copies) of each document with an id.

    ``class_id`` is the smallest id of the documents linked to this one, its own if there
    are none; ``copies`` counts the rows with exactly its words.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    sketched = stored(spark, sketches(docs), "sketches")
    groups = stored(spark, sketched.groupBy("words").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                    "word-groups")
    firsts = groups.select(F.col("first_id").alias("doc_id"))
    banded = sketched.select("doc_id", "bands").join(firsts, "doc_id", "left_semi")
    pairs = stored(spark, candidate_pairs(spark, banded), "candidate-pairs")
    compared = stored(spark, compared_pairs(spark, docs, pairs), "compared-pairs")
    similar = F.col("similarity") >= similarity
    classes = connected_components(spark, compared.filter(similar).select("centre", "doc_id").toDF("a", "b"))
    members = undecided_members(spark, compared, classes, similarity)
    if not members.isEmpty():
        classes = joined_classes(spark, docs, members, classes, similarity)
    named = groups.join(classes, groups["first_id"] == classes["node"], "left").select(
        "words", "copies", F.coalesce("component", "first_id").alias("class_id"))
    found = attach_groups(sketched.select("doc_id", "words"), stored(spark, named, "word-classes"), ["words"], "copies",
                          sketched.count())
    return found.select("doc_id", "class_id", "copies")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest id, and all rows without an id."""
    return keep_ids(docs, near_duplicates(spark, docs, similarity).filter("doc_id = class_id").select("doc_id"))
