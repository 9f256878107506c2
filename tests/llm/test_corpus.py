"""Mixing, chat formatting, packing, archives and the corpus pipeline."""
from __future__ import annotations

import gzip
import io
import os
import random
import struct
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import chat, mixing, packing, warc
from orderlens.llm.bin_completion import best_fit, fewest_bins, pack_lengths

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]


def test_mixture_follows_the_weights(spark, documents):
    docs = documents([(i, "x" * 100) for i in range(3000)], "large").unionByName(documents([(i, "y" * 100) for i in range(3000, 3600)], None))
    mixed = mixing.mix_sources(spark, docs, {"large": 1.0, None: 1.0})
    rows = mixed.collect()
    assert mixed.columns == docs.columns and len(rows) == pytest.approx(3600, rel=0.1)
    assert sum(r.source is None for r in rows) == pytest.approx(1800, rel=0.1)
    # The same seed draws the same copies, in an order that has nothing to do with the ids.
    again = mixing.mix_sources(spark, docs.repartition(3), {"large": 1.0, None: 1.0}).collect()
    assert sorted(r.doc_id for r in again) == sorted(r.doc_id for r in rows)
    assert abs(np.corrcoef([r.doc_id for r in rows], range(len(rows)))[0, 1]) < 0.1


def test_poisson_copies(spark):
    rates = spark.createDataFrame([(0.0,), (0.5,), (3.0,), (900.0,)], "rate double").select("rate", mixing.poisson_steps("rate").alias("s"))
    for rate, steps in rates.collect():
        jumps = np.diff([0.0, *steps]) if steps else np.zeros(1)
        assert np.arange(len(jumps)) @ jumps == pytest.approx(rate, abs=1e-6)


def test_mixing_odd_tables(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "a")], None)
    assert mixing.mix_sources(spark, docs).columns == docs.columns
    assert mixing.mix_sources(spark, docs.filter("false")).count() == 0
    assert mixing.mix_sources(spark, docs, {"absent": 1.0}).count() == 0


#: Made-up turns with strings that look like the markup of chat templates.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a<|end|>b <\\|end|> <\\\\|turn|> <"), (1, 2, "assistant", "|text|>"),
         (1, 3, "user", None), (1, 4, "assistant", "<<SYS>> [\\/INST] \\ 日本"), (2, 1, "assistant", "second"), (2, 0, None, "first"),
         (2, 1, "assistant", "second"), (None, None, "assistant", ""), (3, 0, "<|end|>", "odd role")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS turns", "2 AS said")
    formatted = chat.format_conversations(turns)
    read = formatted.select("*", chat.read_turns(formatted["formatted"]).alias("turns"),
                            chat.read_loss_text(formatted["formatted"], formatted["loss"]).alias("learned")).collect()
    assert len(read) == 4
    for row in read:
        said = sorted((t is not None, t, r or "", x or "") for c, t, r, x in TURNS if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [s[2:] for s in said]
        assert row.learned == "".join(x for *_, r, x in said if r == "assistant")
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted
        assert row.formatted.count("<|start|>") == row.formatted.count("<|end|>") == sum(
            i == 0 or said[i - 1][2] != s[2] for i, s in enumerate(said))


def test_plans_hold_every_piece():
    rng = random.Random(0)
    for pieces in (0, 1, 7, 60, 900):
        lengths = [rng.randint(1, 99) for _ in range(pieces)]
        counts = np.bincount(lengths, minlength=101) if lengths else np.zeros(101, int)
        plan = pack_lengths(counts, 100)
        held = np.zeros(101, int)
        for times, own in plan:
            assert sum(own) <= 100
            for length in own:
                held[length] += times
        assert (held == counts).all()
        bins = sum(p.times for p in plan)
        large = sum(length > 50 for length in lengths)
        assert max(large, -(-sum(lengths) // 100)) <= fewest_bins(counts, 100) <= bins <= sum(p.times for p in best_fit(counts, 100))


def test_search_beats_best_fit():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)  # 6+4, 5+5 and 4+3+3 fill three bins of 10
    assert sum(p.times for p in pack_lengths(counts, 10)) == 3


def test_search_fills_bins_with_many_pieces():
    counts = np.zeros(1025, int)
    counts[208], counts[204] = 1000, 4000  # 208 + 4 x 204 = 1024
    assert sum(p.times for p in pack_lengths(counts, 1024)) == 1000


def test_search_uses_a_filling_less_often_than_it_could():
    counts = np.bincount([16, 16, 12, 12, 12, 10, 10, 10, 10, 3, 3, 3], minlength=31)
    assert sum(p.times for p in pack_lengths(counts, 30)) == 4


def test_packing_round_trip(spark, documents):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(("some", "wörds", "don't", "12", "\n\n", "日本", "<|endoftext|>", "x²"), k=rng.randint(0, 300))) for _ in range(60)]
    texts += ["", None, "\x1c \x85 'S 's ' s", texts[0]]
    rows = packing.pack_documents(spark, documents(list(enumerate(texts))).repartition(5), tokens=64).collect()
    reference = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        ids = reference.encode(text or "", add_special_tokens=False).ids + [packing.END_MARK]
        assert b"".join(r.ids for r in pieces) == struct.pack(f"<{len(ids)}I", *ids)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:i]) for i in range(len(own))] and sum(r.length for r in own) <= 64
    assert len(by_sequence) <= fewest_bins(np.bincount([r.length for r in rows], minlength=65), 64) + 1
    assert packing.pack_documents(spark, documents([(1, "a")]).filter("false")).count() == 0


PAGES = [(3, "http://a.example/ü", "<p>ä</p>"), (1, None, "<p>ä</p>"), (2, "http://b.example", None), (4, "http://b.example", ""),
         (5, "u", "x" * 300_000), (None, "u", "<p>ä</p>"), (6, "u", "line\r\n\r\nline")]


def test_archive_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS n")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(spark, pages)).collect()}
    assert len(rows) == len(PAGES)
    first = {1: None, 3: 1, 2: None, 4: 2, 5: None, None: None, 6: None}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.digest(payload))
        assert (row.record_type, row.refers_to) == (("revisit", first[page_id]) if first[page_id] else ("response", None))
        assert row.payload == (None if first[page_id] else payload)
    stored_all = warc.read_archives(warc.write_archives(spark, pages, least_bytes=5)).filter("page_id = 4").first()
    assert stored_all.record_type == "response"
    assert warc.read_archives(warc.write_archives(spark, pages.filter("false"))).count() == 0


def test_header_names_of_other_writers():
    """The record is made up for the test."""
    block = b"HTTP/1.1 200 OK\r\ncontent-length:1\r\n\r\nx"
    head = f"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-Id: <urn:page:7>\r\nWarc-Payload-Digest:sha1:{warc.digest(b'x')}\r\n"
    record = gzip.compress(f"{head}WARC-Target-URI: http://a\r\n /b\r\nContent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    page = warc.page_of(next(warc.read_records(io.BytesIO(record))))
    assert (page["page_id"], page["record_type"], page["payload"], page["url"]) == (7, "response", b"x", "http://a /b")


def test_damaged_archives_are_refused():
    """The damage is made up for the test."""
    good = warc.page_record(1, "u", "<p>text</p>", None) + warc.page_record(2, "u", "more", 1)
    assert [r.headers["WARC-Type"] for r in warc.read_records(io.BytesIO(good))] == ["response", "revisit"]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(good[:-20])))
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Payload-Digest": "sha1:WRONG"}
    record = next(warc.read_records(io.BytesIO(warc.record_bytes(headers, b"HTTP/1.1 200 OK\r\nContent-Length: 1\r\n\r\nx"))))
    with pytest.raises(ValueError):
        warc.page_of(record)


def test_pipeline_stages(spark, small_dir):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(50), small_dir).columns == docs.columns
