"""Text column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    An expression referenced inside a lambda is re-evaluated for every element. Aliasing it in an earlier projection
    doesn't help, because the optimizer may inline it.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_windows(
    words: Column, size: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, position)` to each sliding window of `size` words, joined by spaces.

    Bind `words` with `let` first to avoid re-evaluating it.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(
        first_words,
        lambda word, i: func(
            F.concat_ws(" ", word, *(words[i + offset] for offset in range(1, size))), i
        ),
    )
