r"""Regex-free pre-tokenization: split texts into the pieces within which BPE merges apply.

The resulting pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class to a transition function of a ten-state
automaton. Function composition is associative, so the state after every code point is computed by
a prefix scan with doubling strides. The previous, current and next states determine whether a
pre-token starts at a code point.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow.compute as pc

from oddsmith.llm.arrays import (
    NUM_CODE_POINTS,
    RaggedArray,
    decode_code_points,
    code_points_where,
)

# Character classes. The last five are used to match contractions.
MARK, LETTER, NUMBER, BLANK, OTHER_WHITE, APOSTROPHE, STMD, RV, E, L = CLASSES = range(
    10
)
# States. CLOSED is the start of a text or the end of a contraction; QUOTE may begin a contraction.
CLOSED, WORD, DIGITS, MARKS, SPACE, WHITE, QUOTE, QUOTE_RV, QUOTE_L, END = STATES = (
    range(10)
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_CLASS_CHARACTERS = {
    BLANK: " ",
    APOSTROPHE: "'",
    STMD: "stmd",
    RV: "rv",
    E: "e",
    L: "l",
}
_DEFAULT_TRANSITIONS = {
    MARK: MARKS,
    NUMBER: DIGITS,
    BLANK: SPACE,
    OTHER_WHITE: WHITE,
    APOSTROPHE: QUOTE,
}
_SPECIAL_TRANSITIONS = {
    (MARKS, APOSTROPHE): MARKS,
    (SPACE, APOSTROPHE): MARKS,
    (QUOTE, APOSTROPHE): MARKS,
    (QUOTE, STMD): CLOSED,
    (QUOTE, RV): QUOTE_RV,
    (QUOTE, L): QUOTE_L,
    (QUOTE_RV, E): CLOSED,
    (QUOTE_L, L): CLOSED,
}
_CONTINUES_FROM = {
    WORD: (SPACE, WORD, QUOTE_RV, QUOTE_L),
    DIGITS: (SPACE, DIGITS),
    MARKS: (SPACE, MARKS, QUOTE),
    CLOSED: STATES,
}


def _next_state(state: int, char_class: int) -> int:
    return _SPECIAL_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, WORD)
    )


def _starts_pretoken(prev_state: int, state: int, next_state: int) -> bool:
    if state in (SPACE, WHITE):
        return prev_state not in (SPACE, WHITE) or next_state not in (SPACE, WHITE, END)
    if state in (QUOTE_RV, QUOTE_L):
        return next_state != CLOSED
    return prev_state not in _CONTINUES_FROM.get(state, ())


def _classes() -> np.ndarray:
    classes = np.full(NUM_CODE_POINTS, MARK, np.uint8)
    classes[code_points_where(pc.utf8_is_alpha)] = LETTER
    classes[code_points_where(pc.utf8_is_numeric)] = NUMBER
    classes[list(WHITE_SPACE)] = OTHER_WHITE
    for char_class, chars in _CLASS_CHARACTERS.items():
        classes[list(chars.encode())] = char_class
    return classes


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


class PreTokenizer:
    """Table-driven automaton. Transition functions are indexed, with the character classes first."""

    def __init__(self):
        class_transitions = [
            tuple(_next_state(state, char_class) for state in STATES)
            for char_class in CLASSES
        ]
        transitions = class_transitions + [(state,) * len(STATES) for state in STATES]
        for transition in transitions:
            transitions += sorted(
                {_compose_transitions(transition, step) for step in class_transitions}
                - set(transitions)
            )
        self._classes = _classes()
        self._composed = np.array(
            [
                [transitions.index(_compose_transitions(a, b)) for b in transitions]
                for a in transitions
            ],
            np.uint8,
        )
        self._open = np.array([len(set(transition)) > 1 for transition in transitions])
        self._state = np.array(
            [transition[CLOSED] for transition in transitions], np.uint16
        )
        self._starts = np.array(
            [_starts_pretoken(*triple) for triple in product(STATES, repeat=3)]
        )

    def _scan(self, transitions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each code point, skipping transitions once they are constant."""
        transitions[text_starts] = self._composed[
            len(CLASSES) + CLOSED, transitions[text_starts]
        ]
        pending = np.flatnonzero(self._open.take(transitions))
        stride = 1
        while len(pending):
            composed = self._composed[
                transitions.take(pending - stride), transitions.take(pending)
            ]
            transitions[pending] = composed
            pending = pending[self._open.take(composed)]
            stride = 2 * stride
        return self._state.take(transitions)

    def __call__(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the bytes of all pre-tokens and each text's bounds as pre-token indices."""
        code_points, byte_bounds = decode_code_points(texts)
        text_bounds = np.unique(code_points.bounds)
        states = self._scan(self._classes.take(code_points.values), text_bounds[:-1])
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_bounds[:-1]], next_states[text_bounds[1:] - 1] = CLOSED, END
        is_start = self._starts.take(
            (prev_states * len(STATES) + states) * len(STATES) + next_states
        )
        pretoken_bounds = np.flatnonzero(np.append(is_start, True))
        return RaggedArray(texts.values, byte_bounds[pretoken_bounds]), np.searchsorted(
            pretoken_bounds, code_points.bounds
        )
