r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into pieces that match

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is classified using two code points of lookahead. Each class defines a transition function of a small
finite automaton. Function composition is associative, so a parallel prefix scan gives the state at every position.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np


class CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LEADING_SPACE = 4  # a space that belongs to the following piece
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_CONTRACTION = 6  # the apostrophe in 's, 't, 'm or 'd
    LONG_CONTRACTION = 7  # the apostrophe in 're, 've or 'll


class State(IntEnum):
    BETWEEN = 0
    IN_OTHERS = 1
    IN_LETTERS = 2
    IN_NUMBERS = 3
    IN_BLANKS = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


# The state after a piece's first code point.
_START_STATES = {
    CharClass.OTHER: State.IN_OTHERS,
    CharClass.LETTER: State.IN_LETTERS,
    CharClass.NUMBER: State.IN_NUMBERS,
    CharClass.BLANK: State.IN_BLANKS,
    CharClass.LEADING_SPACE: State.AFTER_SPACE,
    CharClass.LAST_BLANK: State.BETWEEN,
    CharClass.SHORT_CONTRACTION: State.ONE_TO_GO,
    CharClass.LONG_CONTRACTION: State.TWO_TO_GO,
}

# Letters and numbers added in Unicode 16. Tokenizers recognize them, but Python before 3.14 does not.
_RECENT_UNICODE_RANGES = {
    CharClass.LETTER: """
        1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
        11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
    """,
    CharClass.NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


def find_piece_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which pieces start in a buffer of concatenated UTF-8 texts."""
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
    return byte_offsets[
        _automaton().boundaries(
            _classify(code_points, is_text_start), is_text_start[:-2]
        )
    ]


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    padded = np.pad(code_points, (0, 2))
    char_classes = _char_class_table().take(padded)

    whitespace = np.flatnonzero(char_classes == CharClass.BLANK.value)
    run_ends = whitespace[
        (char_classes[whitespace + 1] != CharClass.BLANK)
        & ~is_text_start[whitespace + 1]
    ]
    char_classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), CharClass.LEADING_SPACE, CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in ("s", "t", "re", "ve", "m", "ll", "d"):
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        char_classes[matches] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
    return char_classes[:-2]


@cache
def _char_class_table() -> np.ndarray:
    by_category = {"L": CharClass.LETTER, "N": CharClass.NUMBER, "Z": CharClass.BLANK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (by_category.get(category[0], 0) for category in categories), np.uint8
    )
    table[list(b"\t\n\v\f\r\x85")] = CharClass.BLANK
    for char_class, spans in _RECENT_UNICODE_RANGES.items():
        for span in spans.split():
            bounds = [int(bound, 16) for bound in span.split("-")]
            table[bounds[0] : bounds[-1] + 1] = char_class
    return table


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state in (State.TWO_TO_GO, State.ONE_TO_GO):
        return (State.ONE_TO_GO if state == State.TWO_TO_GO else State.BETWEEN), False
    if char_class in (
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    ) and state in (State.IN_OTHERS, State.AFTER_SPACE):
        return State.IN_OTHERS, False
    continues_piece = char_class in (
        CharClass.OTHER,
        CharClass.LETTER,
        CharClass.NUMBER,
        CharClass.BLANK,
    ) and state in (_START_STATES[char_class], State.AFTER_SPACE)
    return _START_STATES[char_class], not continues_piece


class _Automaton:
    """Lookup tables for every transition function that a string can induce, and for their compositions."""

    def __init__(self):
        # The first code point of a text uses a separate symbol that ignores the previous text's final state.
        transitions = [
            [_transition(state, char_class) for state in State]
            for char_class in CharClass
        ]
        transitions += [
            [_transition(State.BETWEEN, char_class)] * len(State)
            for char_class in CharClass
        ]
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            functions.extend(
                sorted(
                    {compose(function, step) for step in symbol_functions}.difference(
                        functions
                    )
                )
            )
        function_ids = {function: i for i, function in enumerate(functions)}

        self._size = len(functions)
        self._of_symbol = np.array(
            [function_ids[function] for function in symbol_functions], np.uint16
        )
        self._composed = np.array(
            [function_ids[compose(f, g)] for f in functions for g in functions],
            np.uint16,
        )
        self._is_constant = np.array(
            [len(set(function)) == 1 for function in functions]
        )
        self._result = np.array(
            [function[State.BETWEEN] for function in functions], np.uint8
        )
        self._starts_piece = np.array(
            [starts_piece for row in transitions for _, starts_piece in row]
        )

    def boundaries(
        self, char_classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the code points that start a piece.

        Each pass doubles the number of code points covered by the composed function at each position. The scan stops
        once all functions are constant, since earlier input can no longer affect the state.
        """
        symbols = char_classes + is_text_start * np.uint8(len(CharClass))
        scanned, stride = self._of_symbol.take(symbols), 1
        while not self._is_constant.take(scanned).all():
            scanned[stride:] = self._composed.take(
                scanned[:-stride] * self._size + scanned[stride:]
            )
            stride *= 2
        previous_states = np.roll(self._result.take(scanned), 1)
        return self._starts_piece.take(symbols * len(State) + previous_states)


@cache
def _automaton() -> _Automaton:
    return _Automaton()
