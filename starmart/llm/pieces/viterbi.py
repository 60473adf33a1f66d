"""Viterbi segmentation of sorted words, with one forward step per trie node.

Iterating over sorted words is a depth-first traversal of their trie. The forward table is a stack:
each new word pops back to its common prefix with the previous word and pushes one entry per new character.

For a unigram model, each entry holds the best score for its prefix. BPE scores only rank merges, so
summing them is meaningless. However, a sequence of pieces is the BPE encoding of its text if and only if
every adjacent pair re-encodes to the same pair. BPE therefore uses the same pass, with transition scores
of 0 for such pairs and minus infinity otherwise. The only remaining path is the BPE encoding.
"""

from collections.abc import Iterable, Iterator
from math import inf

from starmart.llm.pieces.model import PieceModel

# In a unigram model, an unknown character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 400_000

# Best path for a prefix: (score, last piece, reversed ids of that piece).
Forward = tuple[float, str, tuple[int, ...]]
# Candidate piece ending at a given position: (length, text, score, reversed ids).
Ending = tuple[int, str, float, tuple[int, ...]]


class Segmenter:
    """Segments boundary-marked words into piece ids, using size-limited caches shared across calls."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._prefixes = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self._endings = {
            piece: (len(piece), piece, model.scores[piece], (model.ids[piece],))
            for piece in model.ids
        }
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._steps: dict[str, tuple[str, list[Ending]]] = {}
        self._stays_apart: dict[tuple[str, str], bool] = {}

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word. Order does not affect the ids, but sorting maximises prefix reuse."""
        transitions = self._steps
        extend_path = self._merged_path if self._model.is_bpe else self._best_path
        forward: list[Forward] = [(0.0, "", ())]
        # The state of each prefix on the stack is its longest suffix that is also a prefix of some piece.
        states, prev_word = [""], ""
        for word in sorted_words:
            prefix_len = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                prefix_len += 1
            del forward[prefix_len + 1 :], states[prefix_len + 1 :]
            state = states[prefix_len]
            for char in word[prefix_len:]:
                state, candidates = transitions.get(state + char) or self._step(
                    state + char
                )
                states.append(state)
                forward.append(extend_path(forward, candidates))
            prev_word, end, reversed_ids = word, len(word), []
            while end:
                _, piece, ids = forward[end]
                reversed_ids += ids
                end -= len(piece)
            yield reversed_ids[::-1]

    def _step(self, text: str) -> tuple[str, list[Ending]]:
        """Return the state after `text` and the pieces that are suffixes of it, longest first.

        An unknown character counts as a piece.
        """
        model = self._model
        suffixes = [text[start:] for start in range(len(text))]
        state = next((suffix for suffix in suffixes if suffix in self._prefixes), "")
        # No matching piece is longer than the state, so texts with the same state share one cached result.
        if (canonical_key := state or text[-1]) != text:
            return _cache_put(
                self._steps,
                text,
                self._steps.get(canonical_key) or self._step(canonical_key),
            )
        candidates = [
            self._endings[suffix] for suffix in suffixes if suffix in self._endings
        ]
        if text[-1] not in model.ids:
            ids = (
                tuple(model.byte_ids[byte] for byte in text[-1].encode())
                if model.byte_ids
                else (model.unknown_id,)
            )
            candidates.append((1, text[-1], self._unknown_score, ids[::-1]))
        return _cache_put(self._steps, text, (state, candidates))

    @staticmethod
    def _best_path(forward: list[Forward], candidates: list[Ending]) -> Forward:
        """Return the highest-scoring path extension, breaking ties in favour of the longer last piece."""
        length, piece, score, ids = max(
            candidates, key=lambda candidate: forward[-candidate[0]][0] + candidate[2]
        )
        return forward[-length][0] + score, piece, ids

    def _merged_path(self, forward: list[Forward], candidates: list[Ending]) -> Forward:
        for length, piece, _, ids in candidates:
            # A valid path always exists, so the single-character fallback needs no check.
            if length == 1:
                break
            prev_piece = forward[-length][1]
            is_valid = self._stays_apart.get((prev_piece, piece))
            if is_valid is None:
                is_valid = _cache_put(
                    self._stays_apart,
                    (prev_piece, piece),
                    self._last_merged(prev_piece + piece) == piece,
                )
            if is_valid:
                break
        return 0.0, piece, ids

    def _last_merged(self, text: str) -> str:
        """Return the last BPE piece of a short text. Merges apply by highest score, leftmost first on ties."""
        get_score = self._model.scores.get
        pieces = list(text)
        merge_scores = [
            get_score(text[idx : idx + 2], -inf) for idx in range(len(text) - 1)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            idx = merge_scores.index(best_score)
            merged = pieces[idx] = pieces[idx] + pieces.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(pieces[idx - 1] + merged, -inf)
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(merged + pieces[idx + 1], -inf)
        return pieces[-1]


def _cache_put(cache: dict, key: object, value: object) -> object:
    if len(cache) >= _MAX_CACHE_SIZE:
        cache.clear()
    cache[key] = value
    return value
