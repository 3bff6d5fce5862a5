r"""Pre-tokenise texts into pieces that byte-level BPE encodes separately, without a regex engine.

The pieces are the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol using its class and two characters of lookahead. A small finite
automaton over the symbols marks where pieces start. Each symbol defines a state transition function,
and composition is associative, so one vectorised prefix scan gives the state at every character.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmart.llm.arrays import (
    as_numpy,
    to_binary_array,
    to_code_points,
    all_unicode_characters,
    flatten_bytes,
    is_utf8_start_byte,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Suffixes that form a separate piece together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Input symbols. An apostrophe is _OTHER unless a one- or two-letter contraction follows. The last
# whitespace character before non-whitespace is split from its run and, if it is a space, becomes
# part of the next piece.
_SYMBOLS = range(8)
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _APOSTROPHE_1,
    _APOSTROPHE_2,
    _WHITE,
    _LAST_BLANK,
    _LAST_WHITE,
) = _SYMBOLS
_STATES = range(8)
(
    _BETWEEN,
    _IN_WORD,
    _IN_NUMBER,
    _IN_OTHER,
    _IN_WHITE,
    _AFTER_BLANK,
    _ONE_LEFT,
    _TWO_LEFT,
) = _STATES


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol == _LETTER and state in (_ONE_LEFT, _TWO_LEFT):
        return (_BETWEEN if state == _ONE_LEFT else _ONE_LEFT), False
    if symbol in (_APOSTROPHE_1, _APOSTROPHE_2) and state not in (
        _IN_OTHER,
        _AFTER_BLANK,
    ):
        return (_ONE_LEFT if symbol == _APOSTROPHE_1 else _TWO_LEFT), True
    if symbol in (_LAST_BLANK, _LAST_WHITE):
        return (_AFTER_BLANK if symbol == _LAST_BLANK else _BETWEEN), True
    next_state = {_LETTER: _IN_WORD, _NUMBER: _IN_NUMBER, _WHITE: _IN_WHITE}.get(
        symbol, _IN_OTHER
    )
    return next_state, state not in (next_state, _AFTER_BLANK)


class PreTokenizer:
    """Split texts into pieces using precomputed character class and state transition tables."""

    def __init__(self) -> None:
        characters = all_unicode_characters()
        self._classes = np.full(len(characters), _OTHER, np.uint8)
        self._classes[as_numpy(pc.utf8_is_numeric(characters))] = _NUMBER
        self._classes[as_numpy(pc.utf8_is_alpha(characters))] = _LETTER
        self._classes[list(map(ord, WHITE_SPACE))] = _WHITE

        # List each symbol's transition first, then the start-of-text variants that reset the
        # state, then their closure under composition.
        steps = [
            tuple(_step(state, symbol)[0] for state in _STATES) for symbol in _SYMBOLS
        ]
        transitions = steps + [(step[_BETWEEN],) * len(_STATES) for step in steps]
        for transition in transitions:
            transitions += sorted(
                {_compose_transitions(transition, step) for step in steps}
                - set(transitions)
            )
        transition_ids = {transition: i for i, transition in enumerate(transitions)}
        self._composed = np.array(
            [
                [
                    transition_ids[_compose_transitions(first, second)]
                    for second in transitions
                ]
                for first in transitions
            ],
            np.uint16,
        )
        self._state_after = np.array(
            [transition[_BETWEEN] for transition in transitions], np.uint8
        )
        self._starts = np.array(
            [_step(state, symbol)[1] for state in _STATES for symbol in _SYMBOLS]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces as byte slices of the texts, and each text's offset into the pieces."""
        data, text_byte_offsets = flatten_bytes(texts)
        code_points, offsets = to_code_points(texts)
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[offsets] = True
        symbols = self._symbols(code_points, is_text_start)

        is_piece_start = is_text_start[: len(code_points)]
        transitions = symbols + is_piece_start * np.uint16(len(_SYMBOLS))
        states = self._state_after.take(self._scan(transitions))
        is_piece_start[1:] |= self._starts.take(
            states[:-1] * len(_SYMBOLS) + symbols[1:]
        )

        piece_byte_offsets = np.flatnonzero(is_utf8_start_byte(data))[is_piece_start]
        pieces = to_binary_array(data, np.append(piece_byte_offsets, len(data)))
        return pieces, np.searchsorted(piece_byte_offsets, text_byte_offsets)

    def _symbols(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Map code points to symbols by class and lookahead, without crossing text boundaries."""
        symbols = self._classes.take(code_points)
        is_whitespace = symbols == _WHITE
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_start[1 : len(code_points)]
        )
        symbols[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LAST_BLANK, _LAST_WHITE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(contraction, 1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            symbols[matches] = _APOSTROPHE_1 if len(contraction) == 1 else _APOSTROPHE_2
        return symbols

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix by recursive halving, with linear work and logarithmic depth."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._compose(transitions[:-1:2], transitions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
