"""Visible text of odd pages, repeated and clashing rows, and the whole pipeline, on small rows made up for the tests."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from contentpulse.llm import decontamination, language_id, packing, secret_scan
from contentpulse.llm.html_text import visible_text


@pytest.mark.parametrize(("page", "text"), [
    ('<p title="use display: none">Hello</p>', "Hello"),
    ("<p data=it's>Hello, it's</p>", "Hello, it's"),
    ('<div style="visibility: hidden">no<b style="visibility:visible">yes</b></div>', "yes"),
    ('<div style="display:none">no<b style="visibility:visible">no</b></div>yes', "yes"),
    ("<p data-x=hidden>shown</p><p hidden>no</p>", "shown"),
    ('<img alt="a > b">after', "after"),
    ("<ol start=3><li>three<li>four", "3. three\n4. four"),
    ('before <a href="never closed>link</a>', 'before <a href="never closed>link</a>'),
])
def test_only_what_is_visible_is_read(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("part", ["<a '", '<a b="', "<div>", "<td>", "<span></b>", "<!x", "<p><td><div>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    def seconds(size: int) -> float:
        page, start = part * (size // len(part)), time.process_time()
        visible_text(page)
        return time.process_time() - start

    assert seconds(400_000) < 16 * max(seconds(50_000), 0.02)


def test_passages_are_found_in_rows_without_an_id_of_their_own(spark):
    passage = " ".join(f"word{k}" for k in range(12))
    docs = spark.createDataFrame([(1, passage), (1, "clean"), (1, "clean"), (None, passage), (None, "clean"), (2, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("a", passage), ("b", "other words that nobody uses"), ("c", "more of them")], "item_id string, text string")
    for block_words in (1, 1000):
        found = decontamination.benchmark_hits(docs, benchmark, block_words=block_words).collect()
        assert sorted((r["doc_id"] or 0, len(r["hits"]), r["items"]) for r in found) == [
            (0, 0, []), (0, 12, ["a"]), (1, 0, []), (1, 0, []), (1, 12, ["a"]), (2, 0, [])]
    left = decontamination.without_benchmark_texts(docs, benchmark)
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == [(0, "clean"), (1, "clean"), (1, "clean"), (2, "")]


def test_columns_named_like_spans_keep_their_values(spark):
    # The key is made up for the test.
    docs = spark.createDataFrame([("password = hunter2hunter2", 5, "mine")], "text string, known int, secrets string")
    assert [tuple(r) for r in secret_scan.without_secrets(docs).collect()] == [("[secret]", 5, "mine")]


def test_samples_hold_the_smallest_hashes_of_each_label(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 50 = 0, 'rare', 'usual') AS lang")
    twice = docs.union(docs)
    found = {(r["lang"], r["doc_id"]) for r in language_id.sample_per_label(twice, twice, "lang", 40).collect()}
    expected = set()
    for label in ("rare", "usual"):
        ranked = docs.where(f"lang = '{label}'").selectExpr("doc_id", "xxhash64(doc_id) AS h").orderBy("h").limit(40).collect()
        expected |= {(label, r["doc_id"]) for r in ranked}
    assert found == expected
    plan = language_id.sample_per_label(docs, docs, "lang", 40)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_pipeline_keeps_one_clean_copy_of_everything(spark, tmp_path):
    chance = random.Random(4)
    lists = {"en": ["the", "house", "with", "garden", "and", "walls"], "fr": ["une", "maison", "avec", "jardin", "et", "murs"]}

    def prose(lang: str) -> str:
        return " ".join(chance.choice(lists[lang]) + chance.choice(["", "s", "t"]) for _ in range(80))

    texts = {k: (prose(lang), lang) for k, lang in enumerate(["en", "fr"] * 20)}
    passage = " ".join(f"item{k}" for k in range(15))
    texts[50] = (texts[3][0] + " more", "fr")
    texts[51] = (prose("en") + " " + passage, "en")
    texts[52] = ("123 456 --- 789", "en")
    texts[53] = (prose("en") + " password = hunter2hunter2", "en")
    rows = [(k, text, lang, "made up", len(text)) for k, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept == set(texts) - {50, 51, 52}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for k in (0, 53):
        ids = tokenizer.encode(texts[k][0].replace("password = hunter2hunter2", "[secret]"), add_special_tokens=False).ids + [0]
        own = sorted((r["start"], r["length"], r["ids_crc32"]) for r in pieces if r["doc_id"] == k)
        assert own == [(start, length, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())) for start, length, _ in own]
        assert sum(length for _, length, _ in own) == len(ids)
