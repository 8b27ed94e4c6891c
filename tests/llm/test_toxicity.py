from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from daybeam.llm import queries, toxicity
from daybeam.llm.arrays import GOLDEN_RATIO_64
from daybeam.llm.corpus import sample_labelled, read_table
from daybeam.llm.toxicity import drop_toxic, train_toxicity
from tests.conftest import get_sample_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    read_column_by_id,
)

# Made-up insults.
INSULTS = ["Grobnik", "snarfhead,", "wüxling!"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, words: int) -> str:
    """Generate a text that contains insults only at the very end."""
    suffix = (INSULTS[(seed + n) % 3] for n in range(2 + words // 40))
    return " ".join([prose(seed, words), *suffix])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (insulting if n % 5 == 0 else prose)(n, 5 * 3 ** (n % 7)) for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    return train_toxicity(documents(spark, texts), labels)


def scores(spark, model, texts) -> list[float]:
    rows = by_id(documents(spark, texts).withColumn("score", model.score("text")))
    return [row.score for row in rows.values()]


def plain_counts(text: str) -> Counter:
    """Count character n-grams per hash bucket, within each word and its boundary padding."""
    counts = Counter()
    for word in re.findall(r"\w+", text.lower()):
        code_points = [0, *map(ord, word), 0]
        for start in range(len(code_points)):
            ngram_hash = int(GOLDEN_RATIO_64)
            for size, code_point in enumerate(code_points[start : start + 10], start=1):
                ngram_hash = (ngram_hash + code_point) * int(GOLDEN_RATIO_64) % 2**64
                counts[ngram_hash >> 64 - toxicity.BUCKET_BITS] += size >= 3
    return +counts


def test_counts_ratios_and_scores_match_reference_implementation(spark):
    texts = [
        insulting(n, 30) if n % 2 else prose(n, 30) + " Kindly!" * (n % 9)
        for n in range(60)
    ]
    labels = spark.createDataFrame([(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    model = train_toxicity(documents(spark, texts), labels)

    doc_counts = list(map(plain_counts, texts))
    ratios = {}
    class_counts = [sum(doc_counts[label::2], Counter()) for label in (0, 1)]
    total_counts = class_counts[0] + class_counts[1]
    scale_factors = [
        (total_counts.total() + 2) / (counts.total() + 1) for counts in class_counts
    ]
    for bucket, count in total_counts.items():
        observed = [counts[bucket] for counts in class_counts]
        clean, toxic = scaled = np.multiply(observed, scale_factors)
        g_statistic = 2 * sum(
            n * math.log(m / count) for n, m in zip(observed, scaled) if n
        )
        if abs(ratio := math.log((toxic + 2) / (clean + 2))) > 1.5 and g_statistic > 15:
            ratios[bucket] = ratio
    assert dict(zip(model.buckets, model.ratios)) == pytest.approx(ratios)
    assert min(ratios.values()) < 0 < max(ratios.values())

    frequencies = (
        np.array(
            [[counts[bucket] for bucket in model.buckets] for counts in doc_counts]
        )
        * 1000
    )
    features = (
        np.log1p(frequencies / [[len(text) + 250] for text in texts]) * model.ratios
    )
    expected = 1 / (1 + np.exp(-model.intercept - features @ model.weights))
    assert scores(spark, model, texts) == pytest.approx(expected)
    # At the optimum, the gradients of the loss and the L2 penalty sum to zero.
    gradient = (expected - np.arange(60) % 2) @ features + 2 * model.weights
    np.testing.assert_allclose(gradient, 0, atol=1e-3)


def test_feature_count_is_not_capped(spark):
    count_exprs = "id AS bucket", "100 * (id % 2) AS clean", "100 - clean AS toxic"
    buckets, ratios = toxicity._select_significant_buckets(
        spark.range(40_000).selectExpr(*count_exprs)
    )
    assert np.array_equal(buckets, np.arange(40_000)) and (ratios > 0).sum() == 20_000


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    data_dir = get_sample_dir("sf0.1")
    rows = by_id(queries.toxicity_scores(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", "toxic")
    assert rows.keys() == read_column_by_id(data_dir).keys()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    pairs = [
        (label, rows[doc_id].predicted)
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    toxic, predicted = np.array(pairs).T
    # In about 5% of the toxic sample documents, noise has replaced every toxic word.
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.005


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    labels = read_table(spark, tiny_dir, "labels")
    flipped = labels["toxic"].bitwiseXOR(queries.is_held_out().cast("int"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, tiny_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    runs = (
        by_id(queries.toxicity_scores(spark, data_dir))
        for data_dir in (tiny_dir, str(tmp_path))
    )
    np.testing.assert_allclose(
        *([row.score for row in rows.values()] for rows in runs), atol=1e-9
    )


def test_scores_full_text_and_classifies_edge_cases_as_clean(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, prose(1001, 100_000)]
    result = scores(
        spark, model, [*clean_texts, insulting(1001, 100_000), "GROBNIK\nWÜXLING"]
    )
    assert (
        0 <= min(result)
        and max(result[:-2]) < 0.5 < min(result[-2:])
        and max(result) <= 1
    )
    assert result[0] == result[1]


def test_text_chunking_does_not_affect_scores(spark, model, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, insulting(1, 300), insulting(2, 10)]
    expected = scores(spark, model, texts)
    monkeypatch.setattr(toxicity, "SLAB_CHARACTERS", 7)
    assert scores(spark, model, texts) == expected


def test_adjacent_rows_do_not_affect_scores(spark, model):
    texts = ["grob", "nik", "grobnik", None, "snarfhead", ""]
    single_partition_df = (
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    expected = [scores(spark, model, [text])[0] for text in texts]
    assert [
        score for (score,) in single_partition_df.select(model.score("text")).collect()
    ] == expected


def test_drop_toxic_keeps_clean_rows_with_all_columns(spark, model):
    texts = [prose(1, 50), prose(1, 50), None, insulting(2, 50)]
    docs = documents(spark, texts, ids=[1, 1, None, 2])
    assert drop_toxic(docs, model).orderBy("doc_id").collect() == docs.orderBy(
        "doc_id"
    ).take(3)
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (1, 0)]]
)
def test_predicts_clean_when_trained_without_toxic_examples(spark, labels):
    texts = ["a", None, "grobnik"]
    model = train_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    [score] = set(scores(spark, model, texts))
    assert 0 < score < 0.5


def test_trains_when_all_labelled_texts_are_empty(spark):
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 0)], LABELS_SCHEMA)
    model = train_toxicity(documents(spark, [None, "", None]), labels)
    assert scores(spark, model, ["any"]) == [pytest.approx(1 / 3)]


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    ids = [n // 2 for n in range(1000)]
    docs = documents(spark, ["a", "b"] * 500, ids).select("doc_id", "text")
    labels = spark.createDataFrame(
        [(n // 2, n % 2) for n in range(4000)], LABELS_SCHEMA
    )
    partitionings = docs, docs.coalesce(1)
    sample, coalesced_sample = (
        by_id(sample_labelled(df, labels, "toxic", 50)) for df in partitionings
    )
    assert (
        sample == coalesced_sample
        and [row[1:] for row in sample.values()] == [("b", 1)] * 50
    )
