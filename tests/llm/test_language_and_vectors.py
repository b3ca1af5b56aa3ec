"""Token alignment, whitening and the language model against direct versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contentpulse.llm import language_model, packing, token_alignment, whitening


def pieces_of(text: str | None, ours: Tokenizer, theirs: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of a text's tokens, cut wherever both tokenizations end a token."""
    if not text:
        return []
    letters = packing.byte_letters()
    a, b = ours.encode(" " + text, add_special_tokens=False).ids, theirs.encode(text)
    bytes_a = [bytes(letters[c] for c in ours.id_to_token(k)) for k in a]
    bytes_b = [bytes([int(theirs.id_to_piece(k)[3:5], 16)]) if theirs.is_byte(k) else theirs.id_to_piece(k).replace("▁", " ").encode()
               for k in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
    cuts = sorted(set(ends_a) & set(ends_b))
    return [([k for k, e in zip(a, ends_a) if low < e <= high], [k for k, e in zip(b, ends_b) if low < e <= high])
            for low, high in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("frequent", [1_000_000, 50])
def test_token_alignment_equals_cuts_at_common_ends(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    chance = random.Random(3)
    parts = ["a", "ing", " ", "  ", "\n", "\t", "<|endoftext|>", "</s>", "é", "日本", "🙂", "▁", "\x00", "22", "'s", "…", "\xa0", "The"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(0, 12))) for _ in range(400)]
    texts += [None, "", " ", "twice the same", "twice the same", "x" * 5000, "word " * 3000]
    path_a, path_b = packing.default_tokenizer(), packing.default_tokenizer(token_alignment.PIECE_FILE)
    docs = spark.createDataFrame([(k, text, "kept out") for k, text in enumerate(texts)], "doc_id bigint, text string, pairs string")
    size = token_alignment.vocabulary_size(path_b)
    found = token_alignment.with_link_counts(spark, token_alignment.align(docs.repartition(3), path_a, path_b), size)

    ours, theirs = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    ours.encode_special_tokens = True
    groups = [pieces_of(text, ours, theirs) for text in texts]
    links = [[(x, y) for a, b in own for x in a for y in b] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    best: dict[int, int] = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    expected = [(
        k, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own),
        len(links[k]), sum(counts[p] == best[p[0]] for p in links[k]), sum(counts[p] for p in links[k]),
    ) for k, own in enumerate(groups)]
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, rows)) == expected


def test_token_alignment_of_an_empty_table(spark):
    path_a, path_b = packing.default_tokenizer(), packing.default_tokenizer(token_alignment.PIECE_FILE)
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.with_link_counts(spark, token_alignment.align(docs, path_a, path_b), 32000).count() == 0


def test_whitening_equals_a_direct_solution(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.normal(size=(300, 40)) * np.linspace(3, 0.2, 40)).tolist()
    vectors += vectors[:50]
    odd = [None, [None] + [0.0] * 39, [float("nan")] + [0.0] * 39, [float("inf")] * 40]
    short = [[1.5, -2.0], [1.5, -2.0, 0.0]]
    table = spark.createDataFrame([(k, v, 0.0) for k, v in enumerate(vectors + short + odd)],
                                  "vec_id bigint, embedding array<double>, whitened double")
    found = whitening.whiten(spark, table, 5).toPandas().sort_values(["vec_id", "component"])
    kept = np.array([v + [0.0] * (40 - len(v)) for v in vectors + short])
    x = np.floor(64 * kept).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (n * x - sums) / n @ directions[:, :5] / np.sqrt(values[:5])
    assert found["vec_id"].tolist() == np.repeat(np.arange(len(kept)), 5).tolist()
    assert set(found["n"]) == {n}
    assert found["deviation"].astype(object).tolist()[::5] == [sum(int(c) ** 2 for c in row) for row in n * x - sums]
    result = found["whitened"].to_numpy().reshape(-1, 5)
    signs = np.sign((result * expected).sum(axis=0))
    assert np.abs(result - signs * expected).max() < 1e-8
    assert np.allclose(found["explained"][:5], values[:5] / values.sum(), rtol=1e-10)
    assert found["identity_error"].max() < 1e-10


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark, spark.createDataFrame(rows, schema)).count() == 0


def test_large_deviations_stay_exact():
    away = np.array([[3_000_000_000, -4_000_000_000], [1, 2]])
    assert [int(v) for v in whitening.squared_lengths(away).to_pylist()] == [25 * 10**18, 5]


def made_up_prose(chance: random.Random, count: int) -> str:
    """Sentences of one of two word lists, so that earlier words tell what follows."""
    own = chance.choice([["Red", "stone", "hill", "near", "the"], ["blaue", "Wolke", "zieht", "fort", "und"]])
    return " ".join(chance.choice(own) for _ in range(count))


def test_language_model_counts_exactly_and_learns(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 8)
    chance = random.Random(11)
    texts = [made_up_prose(chance, chance.randint(5, 300)) for _ in range(400)]
    texts += [None, "", " \t\n", "w" * 3000 + " " + "w" * 3000, "never seen before é 漢字"]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id bigint, text string, n int").repartition(3)
    found = {r["doc_id"]: r for r in language_model.score_texts(spark, docs, F.col("doc_id") % 4 != 1).collect()}

    tokens = [[*(text or "").lower().encode().split(), b""] for text in texts]
    counts = Counter(w for k, own in enumerate(tokens) if k % 4 != 1 for w in own)
    total, size = counts.total(), len(counts)
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in own)
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] <= 0
    held_out = [found[k] for k in range(1, 400, 4)]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


def test_language_model_trains_on_every_text(spark, monkeypatch):
    seen, total = [], language_model.total
    monkeypatch.setattr(language_model, "total", lambda vectors, size: seen.append(total(vectors, size)) or seen[-1])
    docs = spark.createDataFrame([(k, "one two three") for k in range(80)], "doc_id bigint, text string")
    language_model.score_texts(spark, docs, F.col("doc_id") < 60)
    assert sum(sums[-1] for sums in seen) == 60 * 4


def test_chances_of_all_next_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_SYMBOLS", 2)
    texts = spark.createDataFrame([("one two three",), ("two three four four",), ("five",)], "text string")
    known = language_model.vocabulary(language_model.word_counts(texts))
    network = language_model.Network(known.symbol_chances())
    symbols = np.arange(known.own + language_model.CLASSES, dtype=np.int32)
    before = np.tile(np.array([0, 1, 2, 3, 4, len(symbols)], np.int32), (len(symbols), 1))
    assert np.exp(network.log_chances(symbols, before)).sum() == pytest.approx(1, abs=1e-5)
    # Within each class the smoothed counts of its words, and of one new word, add up to the divisor.
    classes = known.symbols()[known.own:len(known.words)] - known.own
    sums = np.bincount(classes, known.counts[known.own:] + 0.5, language_model.CLASSES) + 0.5
    assert np.array_equal(sums, known.class_tokens + 0.5 * (known.class_size + 1))


def test_language_model_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    rows = language_model.score_texts(spark, docs, F.lit(False)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert language_model.score_texts(spark, docs.limit(0), F.lit(True)).count() == 0
