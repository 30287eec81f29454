"""Compile a BPE tokenizer with an end-of-word suffix into a deterministic transducer that counts tokens.

A state holds the pre-tokenizer mode and the merges that later bytes could still complete. A transition
consumes one byte and emits the change in token count, which is zero or negative when the byte completes
merges. States are compiled lazily, so the transition table holds only what the input requires.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spreadscan.llm.vocabulary import BYTE_CHARACTERS

SPACE, LETTER, NUMBER, OTHER, CONTINUATION = range(5)

# An input symbol is a byte, except that each UTF-8 lead byte has one symbol per character class.
FIRST_LEAD, LEADS = 0xC0, 64
ALPHABET_SIZE = FIRST_LEAD + 4 * LEADS
START = 0

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A table entry packs the next state ID into the high bits and the count delta plus this bias into the low byte.
_COUNT_BIAS = 128
_INFINITE_RANK = 1 << 30


class _PendingToken(NamedTuple):
    """A token that can still merge with one that starts with ``pending``, at a rank below ``deadline``.

    ``before`` is the number of tokens preceding it, relative to the running token count.
    """

    token: str
    pending: str
    deadline: int
    before: int


class _State(NamedTuple):
    """The current character class or contraction prefix, pending merges, and the count delta if the word ends."""

    mode: int | str = SPACE
    merges: tuple[_PendingToken, ...] = ()
    closing: int = 0


def classify_ascii_byte(byte: int) -> int:
    character = bytes([byte])
    return (
        SPACE
        if character.isspace()
        else LETTER if character.isalpha() else NUMBER if character.isdigit() else OTHER
    )


class CountingTransducer:
    """Counts tokens by applying ``merges`` to contractions, letter runs, single digits and other non-space runs."""

    def __init__(self, merges: Sequence[Sequence[str]], end_of_word_suffix: str):
        self._word_end = end_of_word_suffix
        self._rank = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._ranks_ahead = defaultdict(list)
        for (left, right), rank in self._rank.items():
            for length in range(len(right.removesuffix(end_of_word_suffix))):
                self._ranks_ahead[left, right[:length]].append(rank)
        self.forget()

    @property
    def size(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear the cache of compiled states. They are recompiled on demand."""
        self._states, self._numbers = [_State()], {_State(): START}
        self._table = np.zeros(ALPHABET_SIZE << 10, np.int32)

    def run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``symbols`` in lockstep from ``states``, and return the final states and token counts."""
        counts = np.full(len(states), -_COUNT_BIAS * symbols.shape[1], np.int64)
        for column in np.ascontiguousarray(symbols.T):
            indices = states.astype(np.intp) * ALPHABET_SIZE + column
            entries = self._table.take(indices)
            if not entries.all():
                for index in np.unique(indices[entries == 0]).tolist():
                    self._compile(index)
                entries = self._table.take(indices)
            states = entries >> 8
            counts += entries & 0xFF
        return states, counts

    def _compile(self, index: int) -> None:
        state_id, symbol = divmod(index, ALPHABET_SIZE)
        if symbol >= FIRST_LEAD:
            char_class = (symbol - FIRST_LEAD) // LEADS
            byte = FIRST_LEAD + symbol % LEADS
        else:
            char_class = classify_ascii_byte(symbol) if symbol < 0x80 else CONTINUATION
            byte = symbol
        state, delta = self._step(
            self._states[state_id], BYTE_CHARACTERS[byte], char_class
        )
        if state not in self._numbers:
            self._numbers[state] = self.size
            self._states.append(state)
            if self.size * ALPHABET_SIZE > len(self._table):
                self._table.resize(self.size * 5 // 4 * ALPHABET_SIZE, refcheck=False)
        self._table[index] = self._numbers[state] << 8 | delta + _COUNT_BIAS

    def _step(
        self, state: _State, character: str, char_class: int
    ) -> tuple[_State, int]:
        if isinstance(state.mode, str):
            return self._step_contraction(state.mode, character, char_class)
        if char_class == CONTINUATION or char_class == state.mode != NUMBER:
            return (state, 0) if state.mode == SPACE else self._extend(state, character)
        if char_class == SPACE or character == "'":
            return _State(SPACE if char_class == SPACE else character), state.closing
        next_state, delta = self._extend(_State(char_class), character)
        return next_state, state.closing + delta

    def _step_contraction(
        self, prefix: str, character: str, char_class: int
    ) -> tuple[_State, int]:
        if prefix + character in CONTRACTIONS:
            word_state, delta = self._extend(_State(OTHER), prefix + character)
            return _State(), delta + word_state.closing
        if any(
            contraction.startswith(prefix + character) for contraction in CONTRACTIONS
        ):
            return _State(prefix + character), 0
        state, total = self._extend(_State(OTHER), prefix[0])
        for step_args in (
            *[(letter, LETTER) for letter in prefix[1:]],
            (character, char_class),
        ):
            state, delta = self._step(state, *step_args)
            total += delta
        return state, total

    def _extend(self, state: _State, characters: str) -> tuple[_State, int]:
        total = 0
        for character in characters:
            new_tokens = self._merge_leftwards(state.merges, character)
            delta = new_tokens[-1].before + 1
            closing = (
                self._merge_leftwards(state.merges, character + self._word_end)[
                    -1
                ].before
                + 1
                - delta
            )
            carried_tokens = [
                (token, pending + character, *rest)
                for token, pending, *rest in state.merges
            ]
            pending_tokens = []
            for token, pending, rank_limit, offset in (*carried_tokens, *new_tokens):
                ranks = self._ranks_ahead.get((token, pending), ())
                # Normalize rank limits that allow the same merges, so that equivalent states are deduplicated.
                if num_allowed := bisect_left(ranks, rank_limit):
                    pending_tokens.append(
                        _PendingToken(
                            token, pending, ranks[num_allowed - 1] + 1, offset - delta
                        )
                    )
            state, total = (
                _State(state.mode, tuple(pending_tokens), closing),
                total + delta,
            )
        return state, total

    def _merge_leftwards(
        self, merges: Sequence[_PendingToken], symbol: str
    ) -> list[_PendingToken]:
        """Return the successively longer tokens ending in ``symbol``, applying the lowest-rank valid merge each time."""
        new_tokens, token, offset = [], symbol, 0
        while True:
            candidates = [
                (rank, left.token, left.before)
                for left in merges
                if left.pending + symbol == token
                and (rank := self._rank.get((left.token, token), _INFINITE_RANK))
                < left.deadline
            ]
            if not candidates:
                return [*new_tokens, _PendingToken(token, "", _INFINITE_RANK, offset)]
            rank, left_token, left_offset = min(candidates)
            new_tokens.append(_PendingToken(token, "", rank, offset))
            token, offset = left_token + token, left_offset
