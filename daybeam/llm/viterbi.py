"""Batched Viterbi segmentation that reuses computation across common word prefixes.

A unigram model scores a path by summing its piece scores. BPE scores are merge priorities, so
their sum is meaningless. However, the BPE segmentation is the only one in which every pair of
adjacent pieces, re-encoded in isolation, yields the same two pieces (Berglund and van der Merwe,
2023). Using this as the transition constraint lets the same forward pass handle BPE.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Container, Iterable
from functools import cache, lru_cache, partial

from daybeam.llm.piece_model import (
    BPE,
    BYTE,
    WORD_BOUNDARY_MARK,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

UNKNOWN_PENALTY = 10.0
# Score per byte after the first for a user-defined piece, so that it outscores its sub-pieces.
USER_BONUS = 0.1
CACHE_SIZE = 1 << 18

Scores = dict[str, float]


class Segmenter:
    """Segments words into subword pieces using a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        self.byte_ids = model.ids_of(BYTE)
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()
        self.is_bpe = model.model_type == BPE
        self.scores = scores = {
            piece: model.scores[piece_id] for piece, piece_id in ids.items()
        }
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        user_defined = model.ids_of(USER_DEFINED)
        for piece, piece_id in user_defined.items():
            num_bytes = len(piece.replace(" ", WORD_BOUNDARY_MARK).encode())
            ids[piece], scores[piece] = piece_id, USER_BONUS * (num_bytes - 1)
        prefixes = {piece[:end] for piece in ids for end in range(len(piece) + 1)}

        # The caches hold no reference to self, so they are freed as soon as this object is.
        memoise = lru_cache(CACHE_SIZE)
        merges = cache(partial(_merge_steps, scores, user_defined))
        self.advance = memoise(partial(_advance, scores, prefixes))
        self.may_follow = memoise(partial(_is_compatible_pair, scores, merges))
        self.reversed_ids = memoise(
            partial(_reversed_ids, ids, self.byte_ids, self.unknown_id)
        )

    def segment(self, sorted_words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated piece ids of all words and the per-word offsets.

        Iterating over sorted words is a depth-first traversal of their trie. For each node from the
        root to the current one, `path` stores the score and last piece of its best segmentation,
        and its longest suffix that is a prefix of a piece. Only unvisited nodes are computed.
        """
        advance = self.advance
        reversed_ids = self.reversed_ids
        select_piece = self._by_merge_order if self.is_bpe else self._by_score
        ids = []
        offsets = [0]
        path = [(0.0, "", "")]
        prev_word = ""
        for word in sorted_words:
            depth = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                depth += 1
            del path[depth + 1 :]
            suffix = path[-1][2]
            for character in word[depth:]:
                suffix, pieces = advance(suffix + character)
                path.append(select_piece(path, pieces, suffix))

            backtracked_ids = []
            depth = len(word)
            prev_word = word
            while depth:
                piece = path[depth][1]
                backtracked_ids += reversed_ids(piece)
                depth -= len(piece)
            ids += backtracked_ids[::-1]
            offsets.append(len(ids))
        return ids, offsets

    def _by_score(self, path: list, pieces: list[str], ending: str) -> tuple:
        totals = [
            path[-len(p)][0] + self.scores.get(p, self.unknown_score) for p in pieces
        ]
        return max(totals), pieces[totals.index(max(totals))], ending

    def _by_merge_order(self, path: list, pieces: list[str], ending: str) -> tuple:
        for piece in pieces:
            if len(piece) == 1 or self.may_follow(path[-len(piece)][1], piece):
                break
        return 0.0, piece, ending


def _advance(
    scores: Scores, beginnings: set[str], ending: str
) -> tuple[str, tuple[str, ...]]:
    """Return the longest suffix that is a piece prefix, and the candidate pieces, longest first."""
    suffixes = [ending[start:] for start in range(len(ending) + 1)]
    pieces = tuple(sys.intern(s) for s in suffixes if s in scores or len(s) == 1)
    return next(s for s in suffixes if s in beginnings), pieces


def _reversed_ids(ids: dict, byte_ids: dict, unknown_id: int, piece: str) -> list[int]:
    if piece in ids or not byte_ids:
        return [ids.get(piece, unknown_id)]
    return [byte_ids[f"<0x{byte:02X}>"] for byte in reversed(piece.encode())]


def _merge_steps(
    scores: Scores, whole: Container[str], piece: str
) -> list[tuple[float, str, str]]:
    """Return (next merge score, first symbol, last symbol) for each BPE merge step of a piece."""
    symbols = [piece] if piece in whole else list(piece)
    steps = []
    while True:
        pair_scores = [
            scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        steps.append(
            (best_score := max(pair_scores, default=-math.inf), symbols[0], symbols[-1])
        )
        if best_score == -math.inf:
            return steps
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [sys.intern(symbols[pos] + symbols[pos + 1])]


def _is_compatible_pair(
    scores: Scores, merges: Callable, left: str, right: str
) -> bool:
    """Return whether BPE builds both pieces without any cross-boundary merge taking priority."""
    right_steps = merges(right)
    if not left or right_steps[-1][1] != right:
        return right_steps[-1][1] == right
    left_steps, i, j = merges(left), 0, 0
    while True:
        (left_score, _, left_last), (right_score, right_first, _) = (
            left_steps[i],
            right_steps[j],
        )
        boundary_score = scores.get(left_last + right_first, -math.inf)
        # Break score ties in favour of the leftmost merge.
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score == right_score == -math.inf:
            return True
        i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
