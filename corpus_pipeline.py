"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the output of the previous one. All but the last preserve the input schema and
update `n_chars` if they modify the text. Extra columns pass through regardless of name, texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from daybeam.llm.corpus import ID, SOURCE, TEXT, deduplicate_by_key, read_table
from daybeam.llm.mixing import apply_mix
from daybeam.llm.near_duplicates import drop_near_duplicates
from daybeam.llm.queries import is_held_out, load_piece_model, training_mix
from daybeam.llm.repeated_spans import remove_repeated_spans
from daybeam.llm.sentence_pieces import encode_and_verify
from daybeam.llm.toxicity import drop_toxic, train_toxicity
from daybeam.runtime import materialise


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Null text counts as empty."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity of five-word shingles).

    Also drops rows with a null id and deduplicates by id, keeping the row with the greatest text
    and breaking ties by the greatest remaining values. All blank texts are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 100 bytes, keeping the first occurrence.

    Documents whose entire text is removed are dropped; null and empty texts are unchanged. Null
    and duplicate ids are handled as in the previous stage.
    """
    docs = deduplicate_by_key(docs, ID, TEXT)
    fully_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_bytes"))
    cleaned = remove_repeated_spans(docs, min_bytes=100).filter(~fully_removed)
    cleaned = cleaned.select(col(ID).alias("id"), col(TEXT).alias("rest"))
    joined = docs.join(cleaned, docs[ID] == cleaned["id"])
    return _refresh_char_counts(
        joined.withColumn(TEXT, cleaned["rest"]).drop(cleaned["id"], cleaned["rest"])
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that samples it.

    Null is treated as its own source. Null and blank texts have no words and are never sampled.
    """
    return _refresh_char_counts(apply_mix(docs, training_mix(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, round-trip check result and token count."""
    encoding = encode_and_verify(TEXT, load_piece_model()).alias("both")
    encoded = docs.select(ID, SOURCE, encoding).select(ID, SOURCE, "both.*")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_spans", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length(TEXT).cast(docs.schema["n_chars"].dataType)
    )
