"""Detect and remove passages that training documents share with a benchmark.

The benchmark is converted to a table of phrases. Each corpus shard gets a word-level FM-index,
which is used to locate every occurrence of every phrase. The corpus is never shuffled.
Phrases are broadcast in blocks of bounded size, and each block requires one scan of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from daybeam.llm.arrays import (
    TokenizedTexts,
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from daybeam.llm.corpus import (
    ID,
    TEXT,
    lower_ascii,
    deduplicate_by_key,
    text_udf,
    sanitise_utf8,
)
from daybeam.llm.fm_index import FMIndex
from daybeam.runtime import materialise

ITEM_ID = "item_id"
# Matches runs of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHARD_BYTES, MAX_SHARD_BYTES = 1 << 20, 1 << 22
SHARD_WORDS = 1 << 20
BLOCK_BYTES = 1 << 26
_POSITION_TYPE = "struct<word: long, byte: long>"
_MATCH_SCHEMA = f"n_words long, spans array<struct<start: {_POSITION_TYPE}, end: {_POSITION_TYPE}>>, item_ids array<string>"
_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
# Lowercases word bytes and maps all other bytes to zero.
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()


class PhraseBlock(NamedTuple):
    """A block of distinct phrases. Phrase i comes from the items ``sources[source_of[i]]``."""

    words: TokenizedTexts
    source_of: np.ndarray
    sources: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> PhraseBlock:
        """Build a block from rows containing a `phrase` and its sorted `item_ids`."""
        codes: dict[tuple, int] = {}
        id_lists = map(tuple, rows["item_ids"].to_pylist())
        source_indices = np.array(
            [codes.setdefault(ids, len(codes)) for ids in id_lists], np.int64
        )
        distinct_id_lists = pa.array(list(codes), pa.list_(pa.string()))
        encoded_ids = distinct_id_lists.values.dictionary_encode()
        sources = pa.ListArray.from_arrays(
            distinct_id_lists.offsets, encoded_ids.indices
        )
        words = split_words(rows["phrase"].combine_chunks())
        return cls(words, source_indices, sources, encoded_ids.dictionary)

    def shard_bytes(self) -> int:
        """Return the shard size, scaled with the block as each shard is searched for all phrases."""
        return min(max(SHARD_BYTES, len(self.words.codes)), MAX_SHARD_BYTES)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return each document's `n_words`, contaminated `spans`, `n_hit` and matched `item_ids`.

    A phrase is any `window_words` consecutive words of a benchmark item, or the whole item if it
    is shorter. Matching ignores case (A to Z), ASCII punctuation and whitespace. Spans are maximal
    runs of matched words, each with the word and UTF-8 byte offsets of its `start` and exclusive
    `end`. `n_hit` counts the words in these spans. Item ids are distinct, sorted strings.

    Null and empty texts have no words, and long texts are never truncated. Documents with a null
    id are dropped; duplicate ids are resolved by keeping the greatest text. Duplicate items count
    once, and an item with a null id is matched but not listed. Extra columns are ignored.
    An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if not 0 < window_words < SHARD_WORDS // 2:
        raise ValueError(f"a window must have 1 to {SHARD_WORDS // 2 - 1} words")
    docs = deduplicate_by_key(
        docs.select(ID, sanitise_utf8(TEXT).alias(TEXT)), ID, TEXT
    )
    phrases = materialise(benchmark_phrases(benchmark, window_words))
    row_bytes = octet_length(concat_ws(" ", "phrase", ITEM_ID))
    num_blocks = math.ceil(
        (phrases.agg(F.sum(row_bytes)).first()[0] or 1) / BLOCK_BYTES
    )
    if num_blocks == 1:
        matches = _search_documents(docs, _broadcast_phrases(phrases))
    else:
        matches = _merged(
            reduce(DataFrame.union, _search_by_block(docs, phrases, num_blocks))
        )
    lengths = transform(
        "spans", lambda span: span["end"]["word"] - span["start"]["word"]
    )
    n_hit = aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    return matches.withColumns({"n_hit": n_hit, "item_ids": sort_array("item_ids")})


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove contaminated spans from each document's text, preserving all other columns.

    Edge cases are handled as in :func:`find_contamination`. Texts with no matches are unchanged.
    """
    docs = deduplicate_by_key(docs, ID, TEXT)
    matches = find_contamination(docs, benchmark, window_words).filter(
        size("spans") > 0
    )
    matches = materialise(matches.select(col(ID).alias("id"), "spans"))
    text_bytes = sanitise_utf8(docs[TEXT]).cast("binary")
    spans = matches["spans"]
    starts = array_prepend(spans["end"]["byte"], lit(0).cast("long"))
    ends = array_append(spans["start"]["byte"], F.length(text_bytes).cast("long"))
    parts = zip_with(
        starts, ends, lambda a, b: substr(text_bytes, a + 1, b - a).cast("string")
    )
    clean_text = coalesce(array_join(parts, ""), docs[TEXT])
    joined = docs.join(matches, docs[ID] == matches["id"], "left")
    return joined.withColumn(TEXT, clean_text).drop(matches["id"], spans)


def benchmark_phrases(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (item_id, phrase) pairs, with each phrase's words joined by spaces."""
    words = regexp_extract_all(
        lower_ascii(sanitise_utf8(TEXT)), lit(WORD_PATTERN), 0
    ).alias("words")
    items = benchmark.select(col(ITEM_ID).cast("string"), words).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(
        starts, lambda pos: array_join(F.slice("words", pos, window_words), " ")
    )
    return items.select(ITEM_ID, explode(ngrams).alias("phrase")).distinct()


def _broadcast_phrases(block: DataFrame) -> Broadcast:
    rows = block.groupBy("phrase").agg(
        sort_array(collect_list(ITEM_ID)).alias("item_ids")
    )
    return block.sparkSession.sparkContext.broadcast(PhraseBlock.of(rows.toArrow()))


def _search_documents(docs: DataFrame, phrases: Broadcast) -> DataFrame:
    shard_bytes = phrases.value.shard_bytes()
    search_udf = text_udf(
        lambda: partial(_search_texts, phrases.value), _MATCH_SCHEMA, shard_bytes
    )
    return docs.select(ID, search_udf(TEXT).alias("found")).select(ID, "found.*")


def _search_by_block(
    docs: DataFrame, phrases: DataFrame, blocks: int
) -> Iterator[DataFrame]:
    """Yield each block's matches. Hashing on the item id too avoids skew from common phrases."""
    for block in range(blocks):
        broadcast = _broadcast_phrases(
            phrases.filter(pmod(xxhash64("phrase", ITEM_ID), blocks) == block)
        )
        yield materialise(_search_documents(docs, broadcast))
        broadcast.destroy()


def _merged(matches: DataFrame) -> DataFrame:
    """Merge matches into one row per document. With starts and ends sorted independently, a merged
    span opens at a start after the previous end, and closes at an end before the next start.
    """

    def collect_sorted(column: str, alias: str) -> Column:
        return sort_array(flatten(collect_list(column))).alias(alias)

    bounds = collect_sorted("spans.start", "starts"), collect_sorted(
        "spans.end", "ends"
    )
    return (
        matches.groupBy(ID, "n_words")
        .agg(*bounds, collect_sorted("item_ids", "item_ids"))
        .selectExpr(
            ID,
            "n_words",
            """zip_with(
            filter(starts, (place, i) -> (place.word <= get(ends, i - 1).word) IS NOT TRUE),
            filter(ends, (place, i) -> (get(starts, i + 1).word <= place.word) IS NOT TRUE),
            (a, b) -> named_struct('start', a, 'end', b)) AS spans""",
            "array_distinct(item_ids) AS item_ids",
        )
    )


class _WordStream(NamedTuple):
    """The concatenated words of a batch of texts, with an empty separator word after each text.

    offsets: index of each text's first word. starts, ends: each word's byte offsets in its text.
    """

    words: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordStream:
        data, byte_offsets = byte_view(texts)
        normalised = (
            np.insert(data, byte_offsets, 0).tobytes().translate(_NORMALISATION_TABLE)
        )
        in_word = np.frombuffer(normalised, np.uint8) > 0
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        byte_offsets = byte_offsets + np.arange(len(byte_offsets))
        word_offsets = np.searchsorted(starts, byte_offsets)
        text_starts = np.repeat(byte_offsets[:-1], np.diff(word_offsets))
        starts, ends = (
            np.insert(pos - text_starts, word_offsets[1:], 0) for pos in (starts, ends)
        )
        word_bytes = np.frombuffer(normalised.translate(None, b"\0"), np.uint8)
        words = binary_array(word_bytes, lengths_to_offsets(ends - starts))
        return cls(words, word_offsets + np.arange(len(word_offsets)), starts, ends)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _search_texts(phrases: PhraseBlock, texts: pa.Array) -> pa.Array:
    stream = _WordStream.of(texts)
    phrase_ids, positions = np.concatenate(
        list(_find_occurrences(phrases.words, stream.words)), axis=1
    )
    columns = {
        "n_words": pa.array(np.diff(stream.offsets) - 1),
        "spans": _merge_spans(
            stream, positions, positions + np.diff(phrases.words.offsets)[phrase_ids]
        ),
        "item_ids": _matched_item_ids(
            phrases, phrase_ids, stream.text_at(positions), len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_occurrences(
    phrases: TokenizedTexts, words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (phrase ids, positions) for each shard. Shards overlap by the longest phrase length."""
    overlap = np.diff(phrases.offsets).max(initial=0)
    vocabulary = phrases.vocabulary
    for start in range(0, len(words), SHARD_WORDS):
        shard = words[start : start + SHARD_WORDS + overlap].dictionary_encode()
        oov_symbol = len(shard.dictionary)
        index = FMIndex(shard.indices.to_numpy(), oov_symbol + 1)
        symbols = pc.index_in(vocabulary.cast(pa.binary()), shard.dictionary).fill_null(
            oov_symbol
        )
        first_rows, counts = index.search(
            symbols.to_numpy()[phrases.codes], phrases.offsets
        )
        yield parent_indices(counts), start + index.locate(
            concat_ranges(first_rows, counts)
        )


def _merge_spans(stream: _WordStream, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent matches into a list of spans per text."""
    starts, ends, is_gap = (
        np.sort(starts),
        np.sort(ends),
        np.ones(len(starts) + 1, bool),
    )
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    text_starts = stream.offsets[stream.text_at(starts)]
    start = pa.record_batch(
        {"word": starts - text_starts, "byte": stream.starts[starts]}
    )
    end = pa.record_batch({"word": ends - text_starts, "byte": stream.ends[ends - 1]})
    spans = pa.record_batch(
        {"start": start.to_struct_array(), "end": end.to_struct_array()}
    )
    return list_array(spans.to_struct_array(), np.searchsorted(starts, stream.offsets))


def _matched_item_ids(
    phrases: PhraseBlock, phrase_ids: np.ndarray, texts: np.ndarray, count: int
) -> pa.Array:
    """Return each text's distinct item ids. Matches with the same item list are deduplicated first."""
    texts, sources = np.divmod(
        np.unique(texts << 32 | phrases.source_of[phrase_ids]), 1 << 32
    )
    item_lists = phrases.sources.take(sources)
    texts = np.repeat(texts, item_lists.value_lengths().to_numpy())
    texts, items = np.divmod(
        np.unique(texts << 32 | item_lists.flatten().to_numpy()), 1 << 32
    )
    return list_array(
        phrases.item_ids.take(items), np.searchsorted(texts, np.arange(count + 1))
    )
