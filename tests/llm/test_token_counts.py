from __future__ import annotations

import os
import random
from base64 import b64decode, b64encode
from pathlib import Path

import pytest
from tiktoken import Encoding
from tokenizers import Tokenizer

from daybeam.llm import queries
from daybeam.llm.token_counts import WORD_PATTERN, MergeTable, token_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    read_column_by_id,
)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.MERGE_TABLE_FILE)


def count_tokens_with_tokenizers(path: str, texts) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def count_tokens_with_tiktoken(path: str, texts, special_tokens=()) -> list[int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    special_ids = {
        token: token_id for token_id, token in enumerate(special_tokens, len(ranks))
    }
    encoding = Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special_ids
    )
    return [len(encoding.encode(text or "", allowed_special="all")) for text in texts]


def test_report_matches_tokenizers_library(spark, small_dir, path):
    texts = read_column_by_id(small_dir)
    counts = zip(texts.items(), count_tokens_with_tokenizers(path, texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for (doc_id, text), n in counts
    ]
    assert sorted(queries.token_counts(spark, small_dir).collect()) == expected


@pytest.fixture(scope="module")
def hard_texts() -> list[str | None]:
    rng = random.Random(1)
    whitespace = [*"     \n\t\r\x0b\x1c\x85    ​　"]
    fragments = [
        *whitespace,
        *"aé日😀7²'.!",
        "'s",
        "'LL",
        "the",
        "aaa",
        "<|endoftext|>",
        "<|endof",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(8000)]
    return [*texts, *EDGE_CASE_TEXTS, prose(1, 50_000), "a" * 100_001, " " * 5000]


def assert_token_counts(
    spark, texts, table: MergeTable, expected_counts: list[int]
) -> None:
    rows = by_id(documents(spark, texts).withColumn("n", token_count("text", table)))
    for text, row, expected in zip(texts, rows.values(), expected_counts, strict=True):
        assert row.n == expected, repr(text[:80])


def test_edge_case_long_and_random_texts_match_tokenizers_library(
    spark, path, hard_texts
):
    assert_token_counts(
        spark,
        hard_texts,
        MergeTable.load(path),
        count_tokens_with_tokenizers(path, hard_texts),
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(spark, small_dir, hard_texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    special_tokens = ["<|endoftext|>"]
    table = MergeTable.load_ranks(path, special_tokens)
    assert_token_counts(
        spark,
        hard_texts,
        table,
        count_tokens_with_tiktoken(path, hard_texts, special_tokens),
    )
    report = by_id(queries.token_counts(spark, small_dir, path)).values()
    assert [row.n_tokens for row in report] == count_tokens_with_tiktoken(
        path, read_column_by_id(small_dir).values()
    )


def test_ranked_token_unreachable_by_merges_matches_only_whole_words(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    path = tmp_path / "made-up.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (b64encode(t), rank) for rank, t in enumerate(tokens))
    )
    assert count_tokens_with_tiktoken(path, ["abc", "abcd"]) == [1, 4]
    assert_token_counts(spark, ["abc", "abcd"], MergeTable.load_ranks(path), [1, 4])


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b", "a b"]])
def test_counts_tokens_for_every_row_regardless_of_id(spark, path, texts):
    docs = documents(spark, texts, ids=[None] * len(texts))
    counts = docs.select(token_count("text", MergeTable.load(path))).collect()
    assert [count for (count,) in counts] == count_tokens_with_tokenizers(path, texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
