from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, sequence, transform

from daybeam.llm import queries
from daybeam.llm.mixing import apply_mix, permute_index, plan_mix
from tests.compare import as_pandas
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    by_id,
    documents,
    prose,
    read_column_by_id,
)


def compute_reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            key: 2 * sizes[key]
            for key in weights
            if scale * weights[key] > 2 * sizes[key]
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets, weights = targets | capped, {
            name: weights[name] for name in weights.keys() - capped
        }


@pytest.fixture(scope="module")
def corpus() -> dict:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, rng.randint(1, 90)) for seed in range(300)),
        prose(0, 9000),
    ]
    sources = rng.choices(["a", "a", "B", "", None, "￮", "😀"], k=len(texts))
    return {"texts": [*texts, " ", "few words"], "sources": [*sources, "blank", "tiny"]}


def test_report_meets_source_token_targets(spark, small_dir, corpus, tmp_path):
    documents(spark, **corpus).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (small_dir, str(tmp_path)):
        rows = by_id(queries.source_mix(spark, data_dir))
        sources = read_column_by_id(data_dir, column="source")
        sizes, sampled_tokens = Counter(), Counter()
        for doc_id, text in read_column_by_id(data_dir).items():
            assert (
                rows[doc_id].size
                == len(WORD_PATTERN.findall(text or ""))
                >= rows[doc_id].taken / 2
            )
            sizes[sources[doc_id]] += rows[doc_id].size
            sampled_tokens[sources[doc_id]] += rows[doc_id].taken
        targets = compute_reference_targets(sizes)
        assert dict(sampled_tokens) == pytest.approx(targets, abs=0.5)
        for doc_id, source in sources.items():
            assert rows[doc_id][2:4] == (sizes[source], pytest.approx(targets[source]))


def test_fills_blocks_and_shards_without_resampling_within_epoch(
    spark, corpus, configure
):
    def collect_segments(seed: int):
        mix = plan_mix(documents(spark, **corpus), (5, 2, 1), 1.5, 2, 16, 200, seed)
        return as_pandas(mix.segments.orderBy("shard", "slot", "position")).fillna(
            "none"
        )

    rows = collect_segments(seed=0)
    by_slot = rows.groupby(["shard", "slot"])
    assert (by_slot["length"].cumsum() - rows["length"] == rows["position"]).all()
    slots = by_slot.agg({"length": "sum", "source": "first"}).reset_index()
    assert list(slots["shard"] * 200 + slots["slot"]) == list(range(len(slots)))
    assert slots["length"].max() == 16
    assert slots[slots["length"] < 16].value_counts("source").max() <= 2
    word_keys = [
        (r.doc_id, r.epoch, r.start + n)
        for r in rows.itertuples()
        for n in range(r.length)
    ]
    assert len(word_keys) == len(set(word_keys))

    fraction = (slots["source"] == "a").mean()
    counts = (slots["source"] == "a").groupby(slots["shard"]).sum()[:-1]
    assert 0.3 < counts.std() / (200 * fraction * (1 - fraction)) ** 0.5 < 2
    assert not rows.equals(collect_segments(seed=1))
    configure("spark.sql.shuffle.partitions", 19)
    assert rows.equals(collect_segments(seed=0))


def test_apply_mix_returns_sampled_words_without_python_udfs(spark, corpus):
    docs_df = documents(spark, **corpus)
    mix = plan_mix(docs_df, {"a": 1, None: 3, "absent": 9}, volume=0.6, block_tokens=32)
    sampled_words = {}
    for segment in mix.segments.orderBy("start").collect():
        words = WORD_PATTERN.findall(corpus["texts"][segment.doc_id])[segment.start :][
            : segment.length
        ]
        sampled_words.setdefault((segment.doc_id, segment.epoch), []).extend(words)
    mixed_df = apply_mix(docs_df, mix)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and {row.source for row in rows} == {
        "a",
        None,
    }
    expected = sorted((doc_id, words) for (doc_id, _), words in sampled_words.items())
    assert (
        sorted((row.doc_id, WORD_PATTERN.findall(row.text)) for row in rows) == expected
    )
    plan = mixed_df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(name in plan for name in ("Python", "InPandas", "InArrow"))


def test_permute_index_is_bijective_and_varies_by_key(spark):
    cases = [(size, key) for size in (1, 2, 3, 64, 997) for key in (0, 1)]
    cases_df = spark.createDataFrame(cases, "n long, key int")
    indices = sequence(lit(0), cases_df.n - 1)
    permuted_indices = transform(
        indices, lambda index: permute_index(index, cases_df.n, cases_df.key)
    )
    permutations = [order for (order,) in cases_df.select(permuted_indices).collect()]
    assert all(sorted(order) == list(range(len(order))) for order in permutations)
    assert sum(a == b for a, b in zip(*permutations[-2:])) < 10


def test_handles_duplicate_ids_null_ids_and_empty_corpus(spark):
    docs_df = documents(spark, ["a b", "a b", "a", "c d e"], ids=[1, 1, 1, None])
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, [1], volume=5))
    assert mixed_df.select("doc_id", "text").collect() == [(1, "a b")] * 2
    for texts in ([], [None, " "]):
        mix = queries.training_mix(documents(spark, texts))
        assert mix.segments.isEmpty()
        assert [row.target for row in mix.documents.collect()] == [0] * len(texts)
