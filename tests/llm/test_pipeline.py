from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from daybeam.llm import near_duplicates, queries
from daybeam.llm.corpus import read_table
from daybeam.llm.lsh_forest import Forest
from daybeam.llm.sentence_pieces import decode_pieces
from daybeam.runtime import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    by_id,
    documents,
    apply_random_edits,
    make_templated_texts,
    prose,
)
from tests.llm.test_near_duplicates import deduplicate_brute_force

# Made-up insults.
INSULTS = " grobnik snarfhead grobnik"


def write_tables(spark, data_dir, texts, labels) -> str:
    sources = [["a", "b", None][doc_id % 3] for doc_id in range(len(texts))]
    docs_df = documents(spark, texts, sources=sources).withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_changes_only_expected_documents(spark, tmp_path):
    texts = [prose(doc_id, 200) + INSULTS * (doc_id % 6 == 0) for doc_id in range(120)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(90)]
    unique_text = prose(500, 200) + "!"
    repeated_span = texts[3][:400]
    texts += [
        texts[1],
        apply_random_edits(texts[2], 1, 2),
        unique_text + repeated_span,
        repeated_span,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_tables(spark, tmp_path, texts, labels)

    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, trimmed = map(by_id, results[:4])
    assert non_toxic == {
        doc_id: row for doc_id, row in raw.items() if doc_id not in range(0, 120, 6)
    }
    duplicate_ids = {120, 121, texts.index("one two")}
    assert deduplicated == {
        doc_id: row for doc_id, row in non_toxic.items() if doc_id not in duplicate_ids
    }
    assert {
        doc_id for doc_id in deduplicated if trimmed.get(doc_id) != deduplicated[doc_id]
    } == {122, 123}
    assert (trimmed[122].text, trimmed[122].n_chars) == (
        unique_text,
        len(unique_text),
    ) and 123 not in trimmed

    mixed_rows = results[4].collect()
    words_before = sum(
        len(WORD_PATTERN.findall(row.text or "")) for row in trimmed.values()
    )
    words_after = sum(len(WORD_PATTERN.findall(row.text)) for row in mixed_rows)
    assert abs(words_after - 1.5 * words_before) <= 1.5 and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    decoded_df = results[5].select(
        "doc_id", decode_pieces("token_ids", queries.load_piece_model())
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        row[:2] for row in mixed_rows
    )
    assert results[5].filter("NOT round_trip").isEmpty()
    sort_columns = ("doc_id", "token_ids")
    pipeline_df = corpus_pipeline.run(spark, data_dir)
    assert (
        pipeline_df.sort(*sort_columns).collect()
        == results[5].sort(*sort_columns).collect()
    )


def test_removes_all_near_duplicates_in_templated_corpus(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        near_duplicates, "Forest", partial(Forest, leaf_size=2, neighbours=0)
    )
    texts = make_templated_texts(pairs=250, changes=17, every=8)
    expected = {
        doc_id
        for doc_id, *_, is_kept in deduplicate_brute_force(texts, 5, 80)
        if is_kept
    }
    assert len(expected) == 250
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    assert set(by_id(stage(spark, documents(spark, texts), str(tmp_path)))) == expected


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


@pytest.mark.parametrize("stage", ["near_duplicates", "repeated_spans"])
def test_keeps_max_source_for_duplicate_id_and_text(spark, tmp_path, stage):
    docs_df = documents(
        spark, list("xxxyyy"), ids=[1, 1, 1, 2, 2, 2], sources=list("abccba")
    )
    rows = by_id(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path)))
    assert [row.source for row in rows.values()] == ["c", "c"]


def test_round_trips_long_text_with_duplicate_and_null_ids(spark, tmp_path):
    texts = {1: prose(1, 200_000), 2: "zu " + prose(2, 50)}
    docs_df = documents(
        spark, [texts[1], texts[2], texts[2], "less", "nobody's"], [1, 2, 2, 2, None]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_rows = tokens_df.select(
        "doc_id", decode_pieces("token_ids", queries.load_piece_model())
    ).collect()
    assert dict(sorted(decoded_rows, key=lambda row: len(row[1]))) == texts
