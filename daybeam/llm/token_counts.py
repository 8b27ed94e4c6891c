"""Count byte-level BPE tokens without materialising the token sequence."""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from daybeam.llm.arrays import byte_view, lengths_to_offsets, split_at
from daybeam.llm.corpus import text_udf

CHUNK_BYTES = 1 << 24
WORD_CACHE_SIZE = 1 << 19

# Pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to their own code point; the rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules over integer symbol ids, where ids 0-255 are the raw bytes.

    Merging `left` and `right` has rank ``ranks[left][right]`` and produces ``results[rank]``.
    Each entry in `whole_words` is a single token that cannot be reached by merging.
    """

    ranks: list[dict[int, int]]
    results: list[int]
    special_tokens: list[str]
    whole_words: frozenset[bytes] = frozenset()

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Load a byte-level BPE tokenizer from JSON, rejecting any other tokenizer type."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        symbol_ids = {chr(byte): byte for byte in _PRINTABLE}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        symbol_ids |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        results = [
            symbol_ids.setdefault(left + right, len(symbol_ids))
            for left, right in pairs
        ]
        ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right) in enumerate(pairs):
            ranks[symbol_ids[left]][symbol_ids[right]] = rank
        return cls(
            ranks, results, [token["content"] for token in config["added_tokens"]]
        )

    @classmethod
    def load_ranks(cls, path: str, special_tokens: Sequence[str] = ()) -> MergeTable:
        """Load a tiktoken file with one base64-encoded token and its rank per line.

        Any two symbols that concatenate to a token merge at that token's rank. The format has no
        special tokens or pre-tokenization regex, so the file must be intended for WORD_PATTERN.
        """
        if any(not token or " " in token for token in special_tokens):
            raise ValueError("special tokens must be neither empty nor hold a space")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens = [
            b64decode(token)
            for token, _ in sorted(lines, key=lambda line: int(line[1]))
        ]
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        results = [symbol_ids.setdefault(token, len(symbol_ids)) for token in tokens]
        ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, token in enumerate(tokens):
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in symbol_ids and right in symbol_ids:
                    ranks[symbol_ids[left]][symbol_ids[right]] = rank
        table = cls(ranks, results, list(special_tokens))
        unreachable = frozenset(
            token for token in tokens if table.merged_length(token) > 1
        )
        return replace(table, whole_words=unreachable)

    def merged_length(self, word: bytes) -> int:
        """Return a word's token count, applying merges by lowest rank, then leftmost position.

        Symbols are stored in a linked list and candidate merges in a heap. Entries invalidated by
        an adjacent merge are skipped when popped. Runs in O(n log n) per word.
        """
        if word in self.whole_words:
            return 1
        ranks, results, length = self.ranks, self.results, len(word)
        # The trailing None is a sentinel for both ends, since index -1 wraps around to it.
        symbols = [*word, None]
        next_pos = [*range(1, length + 1)]
        prev_pos = [*range(-1, length)]
        heap = [
            (rank, pos)
            for pos in range(length - 1)
            if (rank := ranks[word[pos]].get(word[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if (
                symbols[pos] is None
                or ranks[symbols[pos]].get(symbols[right_pos]) != rank
            ):
                continue
            merged = symbols[pos] = results[rank]
            before, after = prev_pos[pos], next_pos[right_pos]
            symbols[right_pos], next_pos[pos], prev_pos[after] = None, after, pos
            length -= 1
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, (rank, pos))
            if before >= 0 and (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, (rank, before))
        return length


def token_count(text: Column | str, merge_table: MergeTable) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty.

    No BOS or EOS tokens are added, and each special token in the text counts as one token.
    Rows are counted independently of their id and other columns. Empty input returns no rows.
    """
    return text_udf(
        lambda: _TokenCounter(merge_table).count_texts, "long", CHUNK_BYTES
    )(text)


class _TokenCounter:
    """Counts tokens once per distinct space-delimited span in a chunk, with an LRU word cache."""

    def __init__(self, merge_table: MergeTable):
        longest_first = sorted(merge_table.special_tokens, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self.split_at_specials = regex.compile(special_pattern).split
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.count_word = lru_cache(WORD_CACHE_SIZE)(merge_table.merged_length)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        spans = split_at(data, offsets, _spaces_after_words(data))
        unique_spans = spans.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._count_stretch, unique_spans), np.int64, len(unique_spans)
        )
        return pa.array(np.diff(lengths_to_offsets(counts[spans.codes])[spans.offsets]))

    def _count_stretch(self, span: bytes) -> int:
        parts = self.split_at_specials(span.decode(errors="replace"))
        count = len(parts) - 1
        for part in parts:
            for word in self.find_words(part):
                count += self.count_word(word.encode())
        return count


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return indices of spaces known to follow non-whitespace, where WORD_PATTERN always splits."""
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    maybe_unicode_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    return spaces[(prev1 > ord(" ")) & ~maybe_unicode_space]


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        config.get("normalizer"),
        *(model.get(option) for option in options),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
