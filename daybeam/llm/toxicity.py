"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

With this scaling (Wang and Manning, 2012), the logistic regression applies weaker regularisation
to n-grams that discriminate between the classes and stronger regularisation to the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, try_divide, zeroifnull
from pyspark.sql.types import IntegerType, StructType

from daybeam.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    parent_indices,
)
from daybeam.llm.corpus import ID, LABEL, TEXT, sample_labelled, text_udf, sanitise_utf8
from daybeam.runtime import materialise

BUCKET_BITS = 22
CHUNK_BYTES = 1 << 17
SLAB_CHARACTERS = 1 << 19
EXAMPLES_PER_TASK = 5000
BUCKETS_PER_BATCH = 1 << 16
MIN_RATIO, MIN_EVIDENCE = 1.5, 15.0
# Frequencies are per 1000 characters, with lengths padded so one word cannot dominate a short text.
FREQUENCY_UNIT, LENGTH_PADDING = 1000, 250


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with a weight and a log-count ratio for each selected n-gram hash bucket.

    Features are frequencies, not counts, since long texts contain unusual n-grams by chance.
    """

    sizes: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null is treated as an empty string. Empty input returns no rows.
        """
        score_udf = text_udf(
            lambda: partial(self._score, self._lookup()), "double", CHUNK_BYTES
        )
        return score_udf(sanitise_utf8(text))

    def _lookup(self) -> np.ndarray:
        bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def _features(self, chosen: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return a sparse COO matrix as sorted (text index, feature index, value) arrays."""
        rows, buckets, counts = _count_ngrams(texts, self.sizes, chosen)
        features = np.searchsorted(self.buckets, buckets)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + LENGTH_PADDING
        frequencies = counts * FREQUENCY_UNIT / lengths[rows]
        return rows, features, np.log1p(frequencies) * self.ratios[features]

    def _score(self, chosen: np.ndarray, texts: pa.Array) -> pa.Array:
        rows, features, values = self._features(chosen, texts)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[features], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))

    def _vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_mask = self._lookup()
        for batch in batches:
            for chunk in (
                batch[part] for part in chunk_slices(batch[TEXT], CHUNK_BYTES)
            ):
                rows, features, values = self._features(bucket_mask, chunk[TEXT])
                offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
                vector_fields = {
                    "type": np.zeros(len(chunk), np.int8),
                    "size": np.full(len(chunk), len(self.buckets), np.int32),
                    "indices": list_array(features.astype(np.int32), offsets),
                    "values": list_array(values, offsets),
                }
                vectors = pa.record_batch(vector_fields).to_struct_array()
                yield pa.record_batch({LABEL: chunk[LABEL], "features": vectors})


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 50_000,
    sizes: Sequence[int] = range(3, 11),
    l2_penalty: float = 2.0,
) -> ToxicityModel:
    """Train on the full text of a deterministic sample of up to `max_examples` labelled documents.

    N-grams of the given `sizes` are extracted within lowercased words, including the surrounding
    spaces. Rows with a null label or id are ignored, ids are deduplicated, and only the text column
    is used for features. If no n-gram is discriminative or the input is empty, the model predicts
    a constant score, which is below 0.5 unless most examples are toxic.

    Ratios are computed from total occurrence counts. A hash bucket becomes a feature if its
    absolute log ratio exceeds MIN_RATIO and its G statistic exceeds MIN_EVIDENCE. The number of
    features is limited only by the number of buckets.
    """
    docs = docs.select(ID, sanitise_utf8(TEXT).alias(TEXT))
    examples = materialise(sample_labelled(docs, labels, label_col, max_examples))
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col(LABEL) == 1)
    ).first()
    prior = float(np.log((2 * num_toxic + 1) / (2 * (num_examples - num_toxic) + 2)))
    model = ToxicityModel(
        tuple(sizes), np.zeros(0, np.int64), np.zeros(0), np.zeros(0), prior
    )
    if num_toxic in (0, num_examples):
        return model

    num_tasks = -(-num_examples // EXAMPLES_PER_TASK)
    examples = examples.repartitionById(num_tasks, F.hash(ID)).sortWithinPartitions(ID)
    buckets, ratios = _select_significant_buckets(_class_counts(examples, model.sizes))
    if not len(buckets):
        return model
    model = replace(model, buckets=buckets, ratios=ratios)

    schema = StructType().add(LABEL, IntegerType()).add("features", VectorUDT())
    lr = LogisticRegression(
        regParam=l2_penalty / num_examples, standardization=False, tol=1e-5
    )
    lr_model = lr.fit(materialise(examples.mapInArrow(model._vectors, schema)))
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and keep those below `threshold`, preserving all columns."""
    return docs.filter(model.score(TEXT) < threshold)


def _count_ngrams(
    texts: pa.Array, sizes: Sequence[int], chosen: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sorted (text index, bucket, count) arrays, optionally filtered by the `chosen` mask.

    Long texts are read in overlapping windows to avoid holding all their n-grams in memory.
    """
    padded = pc.binary_replace_slice(pc.utf8_lower(texts.fill_null("")), 0, 0, " ")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = byte_view(padded)[0].tobytes().decode() + " "
    keys = counts = np.zeros(0, np.int64)
    for start in range(0, offsets[-1], SLAB_CHARACTERS):
        rows = parent_indices(np.diff(offsets.clip(start, start + SLAB_CHARACTERS)))
        window = joined[start : start + len(rows) + max(sizes)]
        new_keys = []
        for positions, buckets in _hash_ngrams(window, sizes, len(rows)):
            selected = (
                slice(None) if chosen is None else np.flatnonzero(chosen[buckets])
            )
            new_keys.append(
                rows[positions[selected]] << BUCKET_BITS | buckets[selected]
            )
        # np.unique counts each existing key once, so add its previous count minus one.
        merged_keys, totals = np.unique(
            np.concatenate([keys, *new_keys]), return_counts=True
        )
        totals[np.searchsorted(merged_keys, keys)] += counts - 1
        keys, counts = merged_keys, totals
    return *np.divmod(keys, 1 << BUCKET_BITS), counts


def _hash_ngrams(
    text: str, sizes: Sequence[int], end: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the positions and hash buckets of n-grams starting before `end`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_map = np.zeros(code_points.max() + 1, np.uint64)
    word_chars = [
        cp
        for cp in np.flatnonzero(np.bincount(code_points))
        if _is_word_character(chr(cp))
    ]
    char_map[word_chars] = word_chars
    code_points = char_map[code_points]

    hashes = np.full(len(code_points), GOLDEN_RATIO_64)
    is_word_char = code_points > 0
    within_word = np.ones(len(code_points), bool)
    for size in range(1, min(max(sizes), len(code_points)) + 1):
        num_ngrams = len(code_points) - size + 1
        hashes = (hashes[:num_ngrams] + code_points[size - 1 :]) * GOLDEN_RATIO_64
        if size > 2:
            within_word = within_word[:num_ngrams] & is_word_char[size - 2 : -1]
        if size in sizes:
            positions = np.flatnonzero(within_word[:end])
            yield positions, (hashes[positions] >> (64 - BUCKET_BITS)).view(np.int64)


def _is_word_character(character: str) -> bool:
    """Match ASCII alphanumerics and non-ASCII except separators, punctuation and controls."""
    return (
        character.isalnum()
        if character.isascii()
        else category(character)[0] not in "ZPC"
    )


def _class_counts(examples: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Count the occurrences of each observed bucket in clean and toxic examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in (
                batch[part] for part in chunk_slices(batch[TEXT], CHUNK_BYTES)
            ):
                rows, buckets, counts = _count_ngrams(chunk[TEXT], sizes)
                np.add.at(totals, 2 * buckets + chunk[LABEL].to_numpy()[rows], counts)
        clean, toxic = totals.reshape(-1, 2).T
        seen = np.flatnonzero(np.logical_or(clean, toxic))
        counts_table = pa.table(
            {"bucket": seen, "clean": clean[seen], "toxic": toxic[seen]}
        )
        yield from counts_table.to_batches(BUCKETS_PER_BATCH)

    subtotals = examples.mapInArrow(
        count_partition, "bucket long, clean long, toxic long"
    )
    return materialise(
        subtotals.groupBy("bucket").sum("clean", "toxic").toDF(*subtotals.columns)
    )


def _select_significant_buckets(counts: DataFrame) -> list[np.ndarray]:
    """Return the buckets passing the log-ratio and G-test thresholds, with signed log ratios."""
    totals = (
        counts.agg(*(F.sum(label).alias(label) for label in ("clean", "toxic")))
        .fillna(0)
        .first()
    )

    def scale_count(label: str) -> Column:
        """Estimate a bucket's count if all examples had this label."""
        return col(label) * ((sum(totals) + 2) / (totals[label] + 1))

    def compute_g_term(label: str) -> Column:
        observed_to_expected = try_divide(
            scale_count(label), col("clean") + col("toxic")
        )
        return col(label) * zeroifnull(log(observed_to_expected))

    log_ratio = log((scale_count("toxic") + 2) / (scale_count("clean") + 2))
    g_statistic = 2 * (compute_g_term("clean") + compute_g_term("toxic"))
    significant = counts.filter(
        (F.abs(log_ratio) > MIN_RATIO) & (g_statistic > MIN_EVIDENCE)
    )
    selected = significant.select("bucket", log_ratio).toArrow().sort_by("bucket")
    return [column.to_numpy() for column in selected.columns]
