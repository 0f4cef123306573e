"""Joins against brute force, the language model against exact counts, classifiers on texts kept from them."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgeloom.llm import common, embeddings, language_model, quality, shingles, toxicity
from edgeloom.llm.components import Union
from edgeloom.operators.components import components


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, shingles.BLOCK), (5, 80, shingles.BLOCK), (3, 90, 10), (5, 80, 10)])
def test_near_copies_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(shingles, "BLOCK", block)
    rng = np.random.default_rng(1)
    base = [[f"w{x}" for x in rng.integers(0, 500, 150)] for _ in range(5)]
    texts = {}
    for i in range(300):
        words = list(base[i % 5])
        for at in rng.integers(0, 150, rng.integers(0, 9)):
            words[at] = f"new{i}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + size]) for k in range(151 - size)} for i, t in texts.items()}
    union = Union()
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                union.join(i, j)
    found = shingles.joined(spark.createDataFrame(list(texts.items()), "row long, text string"), size, percent).collect()
    assert {r["row"]: (r["n_shingles"], r["component"]) for r in found} == {i: (len(sets[i]), union.find(i)) for i in texts}


def test_one_of_each_keeps_odd_rows(documents, nothing):
    kept = shingles.one_of_each(documents).collect()
    assert kept[0].asDict().keys() == set(documents.columns)
    assert sorted((r["text"] or "")[:9] for r in kept) == sorted(["common0 t", "", "", "word0 and", "one two", " \n\t", "lost id", "another t"])
    assert shingles.one_of_each(nothing).count() == 0


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * 0.12).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(5)] + [(500, None, 0), (501, [0.0] * 20, 0), (502, [float("nan")] * 20, 0), (503, [None] + [1.0] * 19, 0), (504, rows[0][1], None)]
    units = {i: embeddings.unit(v) for i, v, label in rows if label is not None and embeddings.unit(v) is not None}
    labels, union, count = {r[0]: r[2] for r in rows}, Union(), Counter()
    for i in units:
        for j in units:
            if j < i and labels[i] == labels[j] and units[i] @ units[j] >= 0.93:
                union.join(i, j)
                count.update([i, j])
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {r[0]: (count[r[0]], union.find(r[0])) for r in rows}


def test_vectors_of_different_lengths_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.0, 0.0], 0), (4, [1.0, 0.01, 0.0], 0), (5, [1.0], 0)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_without_labels_all_documents_pass_the_classifiers(spark, documents, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.of_good_quality):
        assert stage(spark, documents, str(tmp_path)).count() == documents.count()


def test_wide_vectors_at_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 1000, 1024))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9301 * a + np.sqrt(1 - 0.9301**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(2 * i + k, v.tolist(), 0) for i, pair in enumerate(zip(a, b)) for k, v in enumerate(pair)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == 2000 and all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] // 2 * 2 for r in found)


def test_language_model_knows_exact_counts_and_beats_the_baseline(documents, nothing):
    rows = language_model.score(documents, documents).collect()
    counts = Counter(w for r in documents.collect() for w in [*(r["text"] or "").lower().split(), None])
    total, words = sum(counts.values()), len(counts)
    expected = sum(math.log10(counts[w] + 0.5) - math.log10(total + 0.5 * (words + 1)) for w in ["one", "two", None])
    own = next(r for r in rows if r["doc_id"] == 8)
    assert (own["n_tokens"], own["n_known"], own["train_tokens"]) == (3, 3, total) and own["base_score"] == pytest.approx(expected)
    assert len(rows) == documents.count() and sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert {r["n_known"] for r in language_model.score(documents, nothing).collect()} == {0}


def model_scores(texts, training):
    """log10 of each text's probability from exact counts of words and pairs, with the filter's scale of counts."""
    words, pairs, contexts = Counter(), Counter(), Counter()
    tokens = lambda text: [*(text or "").lower().split(), None]
    for text in training:
        line = tokens(text)
        words.update(line)
        contexts.update(["start", *line])
        pairs.update(zip(["start", *line], line))
    rough = lambda n: language_model.VALUES[np.searchsorted(language_model.STEPS, n, "right")]
    weight, unseen = sum(map(rough, words.values())), (sum(n == 1 for n in words.values()) + 1) / (sum(words.values()) + 2)

    def one(before, word):
        single = (1 - unseen) * rough(words[word]) / weight if words[word] else unseen
        seen, lean = rough(contexts[before]), language_model.FIXED_WEIGHT + language_model.SHARE * rough(contexts[before])
        return math.log10((min(rough(pairs[before, word]), seen) + lean * single) / (seen + lean))

    return [sum(one(a, b) for a, b in zip(["start", *tokens(text)], tokens(text))) for text in texts]


@pytest.mark.parametrize("size", [3000, 8_000_000])
def test_scores_equal_those_of_exact_counts(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "TEXT_PER_SLICE", size)
    monkeypatch.setattr(language_model, "TEXT_PER_CHUNK", size)
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 64)  # so sparse that no n-gram here is found by mistake
    rng = np.random.default_rng(7)
    texts = [None, "", " ", "Word1 wORD2"] + [" ".join(f"word{int(x)}" for x in rng.exponential(20, rng.integers(1, 60))) for _ in range(300)]
    texts += ["word1 " * 400, "word2 word3"] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score(rows, rows.where("doc_id % 3 > 0")).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(model_scores(texts, [t for i, t in enumerate(texts) if i % 3]))


def test_filter_returns_counts_never_too_low():
    keys, counts = language_model.mix(np.arange(1, 5001, dtype=np.uint64)), np.arange(1, 5001)
    found = language_model.VALUES[language_model.probed_steps(language_model.filter_slice(keys, counts), keys)]
    assert (found >= counts * 0.8).all() and np.median(found / counts) < 1.15


def test_pooled_vectors_equal_a_plain_loop():
    vectors = np.random.default_rng(8).normal(size=(quality.BUCKETS, quality.DIM))
    text = "one two two three " * 50 + "four"
    each = np.array([vectors[b] for b in quality.token_buckets(text)])
    assert quality.QualityModel(vectors).pooled(text)[:-1] == pytest.approx(np.concatenate([each.mean(0), each.std(0)]))


def test_vectors_summed_in_levels_equal_a_plain_sum(spark, monkeypatch):
    monkeypatch.setattr(common, "MERGED_AT_ONCE", 3)

    def add(total, columns):
        np.add.at(total, np.array(columns["id"]) % 37, 1)

    found = common.summed_vector(spark.range(0, 5000, 1, 11), ["id"], 37, add)
    assert found.tolist() == np.bincount(np.arange(5000) % 37).tolist()


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_texts_kept_from_them(spark, documents, kind):
    rng = np.random.default_rng(4)
    # made-up texts: one in three holds words that mark it
    rows = [(i, " ".join([f"word{x}" for x in rng.integers(0, 300, 60)] + ["badword ***"] * 4 * (i % 3 == 0)), int((i % 3 == 0) == (kind == "toxic"))) for i in range(1500)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {kind} int")
    fit, add = (toxicity.fit_toxicity, toxicity.with_toxicity) if kind == "toxic" else (quality.fit_quality, quality.with_quality)
    model = fit(table, table)
    right = add(table, model).where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).select(((F.col("score") >= 0.5).cast("int") == F.col(kind)).alias("ok")).collect()
    assert np.mean([r["ok"] for r in right]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in add(documents, model).collect())
    assert add(documents, fit(table.where("false"), table)).count() == documents.count()
