"""One report per corpus operator: a function of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from daybeam.llm.conversations import repair_conversations, summarise_repairs
from daybeam.llm.corpus import ID, TEXT, read_table, utf8_bytes
from daybeam.llm.decontamination import find_contamination
from daybeam.llm.mixing import MixPlan, plan_mix
from daybeam.llm.near_duplicates import near_duplicate_groups
from daybeam.llm.piece_model import PieceModel
from daybeam.llm.quality import (
    learn_quality_rules,
    with_quality_verdicts,
    with_text_counts,
)
from daybeam.llm.repeated_spans import remove_repeated_spans
from daybeam.llm.sentence_pieces import encode_and_verify
from daybeam.llm.sharding import assign_balanced_shards
from daybeam.llm.spelling_variants import count_words, group_variants, word_occurrences
from daybeam.llm.token_counts import MergeTable, token_count
from daybeam.llm.top_k import VEC_ID, VECTOR, quantise, top_k_inner_products
from daybeam.llm.toxicity import train_toxicity
from daybeam.llm.warc import PAGE_ID, read_warc, write_warc
from daybeam.runtime import resolve_output_dir, materialise

PIECE_MODEL_FILE = "piece_bpe_32k.model"
MERGE_TABLE_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles and flag which to keep."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, similarity=0.85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th embedding, quantised to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        VECTOR, quantise(VECTOR, 64)
    )
    return top_k_inner_products(vectors.filter(col(VEC_ID) % 20 == 0), vectors, k=20)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 100+ bytes; report counts and a hash of each remaining text."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        ID,
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    result_col = encode_and_verify(TEXT, load_piece_model(model_path)).alias("both")
    encoded = (
        read_table(spark, data_dir, "documents")
        .select(ID, result_col)
        .select(ID, "both.*")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, kept flag and the learned rule that rejects it, if any."""
    docs = read_table(spark, data_dir, "documents").select(ID, TEXT)
    text_counts = materialise(with_text_counts(docs).drop(TEXT))
    rules = learn_quality_rules(text_counts, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality_verdicts(text_counts, rules).select(
        ID, *count_cols, "base_failed", "kept", "rule"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained with 20% of documents held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        ID, is_held_out().alias("held_out"), model.score(TEXT).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    mix = training_mix(read_table(spark, data_dir, "documents"))
    sampled_counts = mix.segments.groupBy(ID).agg(F.sum("length").alias("taken"))
    documents = mix.documents.join(sampled_counts, ID, "left").fillna({"taken": 0})
    return documents.select(ID, "size", "source_size", "target", "taken")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    warc_dir = resolve_output_dir(spark, output_dir)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    pages = read_warc(spark, warc_dir, with_payloads=False)
    return pages.select(
        PAGE_ID, "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    path = tokenizer_path or _resolve_tokenizer_path(MERGE_TABLE_FILE)
    merge_table = (
        MergeTable.load_ranks(path)
        if path.endswith(".tiktoken")
        else MergeTable.load(path)
    )
    n_bytes = octet_length(utf8_bytes(TEXT)).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir, "documents")
    counts = docs.select(ID, n_bytes, token_count(TEXT, merge_table).alias("n_tokens"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    With this strategy, changing the shard count requires reassignment, so grown_shard is null.
    """
    assignments = assign_balanced_shards(
        read_table(spark, data_dir, "documents"), shards
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        ID, "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors, minimum-cost repair and a hash of the repaired messages."""
    return summarise_repairs(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Summarise benchmark contamination per document: overlapping words and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words).select(
        ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repeated word of seven or more letters to a much more frequent spelling, if any."""
    return group_variants(
        count_words(word_occurrences(read_table(spark, data_dir, "documents")))
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return crc32(col(ID).cast("string")) % 5 == 0


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights 5, 2, 1, capped at two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at `path`, or the default model in $TOKENIZER_DIR."""
    return PieceModel.load(path or _resolve_tokenizer_path(PIECE_MODEL_FILE))


def _resolve_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {name}, or name its folder in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
