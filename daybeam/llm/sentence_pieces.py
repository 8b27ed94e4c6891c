"""Encode text as SentencePiece token ids and decode ids back to text."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from daybeam.llm.arrays import (
    TokenizedTexts,
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    split_at,
)
from daybeam.llm.corpus import text_udf, sanitise_utf8
from daybeam.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    WORD_BOUNDARY_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from daybeam.llm.viterbi import Segmenter

CHUNK_BYTES = 10 << 20
DECODE_BATCH_SIZE = 1024
# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids matching the sentencepiece library, without BOS or EOS tokens.

    Distinct words are normalised and segmented once per chunk. Null and empty texts produce an
    empty array, and invalid UTF-8 bytes are treated as replacement characters. Each row is encoded
    independently and in full, regardless of its id, length or other columns. Empty input returns
    an empty result.

    When two segmentations of a word tie under a unigram model, the library's choice depends on
    rounding in the score of the whole text. This implementation always segments a word the same
    way, so results may differ on ties.
    """

    def make_encoder():
        return partial(_encode, model, Segmenter(model))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each derived column.
    return text_udf(make_encoder, "array<int>", CHUNK_BYTES).asNondeterministic()(
        sanitise_utf8(text)
    )


def encode_and_verify(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of `token_ids` and `round_trip`, which is true if they decode to the input.

    Both steps run in one Python worker, so the ids are transferred to the JVM only once.
    """

    def make_encoder():
        segmenter = Segmenter(model)
        surfaces = _surface_forms(model)

        def encode_and_verify_chunk(texts: pa.Array) -> pa.Array:
            ids = _encode(model, segmenter, texts)
            round_trip = pc.equal(_decode(model, surfaces, ids), texts.fill_null(""))
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        return encode_and_verify_chunk

    udf = text_udf(
        make_encoder, "token_ids array<int>, round_trip boolean", CHUNK_BYTES
    )
    return udf.asNondeterministic()(sanitise_utf8(text))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. With byte fallback this recovers the normalised input, except
    that a literal word boundary mark decodes to a space.

    Null or empty arrays decode to an empty string. Null and out-of-vocabulary ids map to the
    unknown piece. Each invalid UTF-8 byte becomes the replacement character.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(model, _surface_forms(model), id_lists)

    return arrow_udf(decode, "string")(ids)


def _encode(model: PieceModel, segmenter: Segmenter, texts: pa.Array) -> pa.Array:
    # Arrow's allocator would otherwise retain the previous chunk's memory on top of this one's.
    pa.default_memory_pool().release_unused()
    words = _pretokenize(model, texts)
    order = pc.sort_indices(words.vocabulary).to_numpy()
    sorted_words = (
        words.vocabulary.take(order).cast(pa.string()).to_numpy(zero_copy_only=False)
    )
    ids, word_offsets = segmenter.segment(sorted_words)
    ids_by_word = list_array(np.array(ids, np.int32), np.array(word_offsets)).take(
        np.argsort(order)
    )
    encoded_words = ids_by_word.take(words.codes)
    ids = encoded_words.values.to_numpy()
    offsets = encoded_words.offsets.to_numpy()[words.offsets]
    if not segmenter.byte_ids:
        ids, offsets = _merge_consecutive_unknowns(ids, offsets, segmenter.unknown_id)
    return list_array(ids, offsets)


def _pretokenize(model: PieceModel, texts: pa.Array) -> TokenizedTexts:
    """Split texts into words, keeping leading spaces to represent word boundary marks."""
    texts = texts.fill_null("")
    is_empty = pc.equal(texts, "")
    if model.rules:
        texts = _normalise(model, texts)
    if model.trims_spaces:
        texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " +", " ")
        texts = pc.utf8_rtrim(texts, " " + WORD_BOUNDARY_MARK)
        is_empty = pc.equal(texts, "")
    if model.dummy_prefix:
        texts = pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " "))
    data, offsets = byte_view(pc.replace_substring(texts, WORD_BOUNDARY_MARK, " "))
    space_positions = np.flatnonzero(data == ord(" "))
    split_points = space_positions[data[space_positions - 1] != ord(" ")]
    if model.model_type == BPE and USER_DEFINED in model.piece_types:
        # User-defined pieces never take part in BPE merges, so treat each as a separate word.
        find_user_pieces = model.user_pieces(" ").finditer
        spans = [
            piece.span()
            for text_bounds in pairwise(offsets)
            for piece in find_user_pieces(data, *text_bounds)
        ]
        split_points = np.append(split_points, np.array(spans, np.int64))
    return split_at(data, offsets, split_points)


def _normalise(model: PieceModel, texts: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    words = split_at(data, offsets, np.flatnonzero(data == ord(" ")))
    protected_pattern = model.user_pieces(WORD_BOUNDARY_MARK)
    normalised_words = [
        model.rules.apply(word, protected_pattern)
        for word in words.vocabulary.to_pylist()
    ]
    data, word_offsets = byte_view(
        pa.array(normalised_words, pa.binary()).take(words.codes)
    )
    return binary_array(data, word_offsets[words.offsets]).cast(pa.string())


def _merge_consecutive_unknowns(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple:
    """Collapse consecutive unknown tokens within each text into a single token."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def _surface_forms(model: PieceModel) -> pa.Array:
    """Return the decoded bytes of every piece: all mid-text forms, then all start-of-text forms."""
    special_surfaces = {UNKNOWN: model.unknown_surface, CONTROL: b""}
    return pa.array(
        (
            bytes.fromhex(piece[3:5])
            if piece_type == BYTE
            else special_surfaces.get(piece_type, piece.removeprefix(prefix).encode())
        )
        for prefix in ("", " " if model.dummy_prefix or model.trims_spaces else "")
        for piece, piece_type in zip(model.spellings, model.piece_types)
    )


def _decode(model: PieceModel, surfaces: pa.Array, id_lists: pa.Array) -> pa.Array:
    batches = (
        id_lists.slice(start, DECODE_BATCH_SIZE)
        for start in range(0, len(id_lists), DECODE_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [_decode_batch(model, surfaces, batch) for batch in batches]
    )


def _decode_batch(
    model: PieceModel, surfaces: pa.Array, id_lists: pa.Array
) -> pa.Array:
    vocab_size = len(model.spellings)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < vocab_size), ids, model.piece_types.index(UNKNOWN)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())

    # If the model trims spaces, start-of-text forms still apply after leading standalone word marks.
    lengths = pc.binary_length(surfaces).to_numpy()[
        vocab_size if model.trims_spaces else 0 :
    ]
    non_empty = np.append(np.flatnonzero(lengths[ids]), len(ids))
    starts = offsets[:-1]
    ends = np.minimum(non_empty[np.searchsorted(non_empty, starts)] + 1, offsets[1:])
    ids[concat_ranges(starts, ends - starts)] += vocab_size
    data, piece_offsets = byte_view(surfaces.take(ids))
    texts = binary_array(data, piece_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped]
        )
