"""String helpers for matching manually entered codes, parsing numbers and formatting name lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.functions.logic import ColumnOrName, any_of, as_column, is_true

MAX_INT_DIGITS = 9
MAX_LONG_DIGITS = 18


def normalize_code(text: ColumnOrName) -> Column:
    """Normalize a manually entered code for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def is_any(normalized_code: ColumnOrName, *values: str) -> Column:
    """Return whether an already normalized code is in `values`, or null if the code is null."""
    return as_column(normalized_code).isin([value.lower() for value in values])


def like_any(normalized_code: ColumnOrName, *patterns: str) -> Column:
    """Return whether a normalized code matches any LIKE pattern. `%` is the only special character."""
    escaped_patterns = (
        pattern.lower().replace("\\", r"\\").replace("_", r"\_") for pattern in patterns
    )
    return any_of(map(as_column(normalized_code).like, escaped_patterns))


def code_in(text: ColumnOrName, *values: str) -> Column:
    """Normalize a raw code and apply `is_any`."""
    return is_any(normalize_code(text), *values)


def code_like(text: ColumnOrName, *patterns: str) -> Column:
    """Normalize a raw code and apply `like_any`."""
    return like_any(normalize_code(text), *patterns)


def normalize_unaccented(text: ColumnOrName) -> Column:
    """Build a join key that ignores accents, case and trailing spaces."""
    return F.collate(F.rtrim(text), "UNICODE_CI_AI")


def has_text(text: ColumnOrName) -> Column:
    """Return false for null, empty or space-only strings, and true otherwise."""
    return is_true(F.rtrim(text) != "")


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regular expression matches the entire string."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def whole_number(text: ColumnOrName, max_digits: int = MAX_LONG_DIGITS) -> Column:
    """Parse a string of 1 to `max_digits` digits as an integer, returning null for any other input."""
    digits = F.when(full_match(text, f"[0-9]{{1,{max_digits}}}"), as_column(text))
    return digits.cast("int" if max_digits <= MAX_INT_DIGITS else "bigint")


def format_natural_list(items: ColumnOrName) -> Column:
    """Format an array as "A", "A and B" or "A, B and C", returning null if it is empty."""
    count = F.size(items)
    last_item = F.try_element_at(items, F.lit(-1))
    leading_items = F.array_join(
        F.slice(items, 1, F.greatest(count - 1, F.lit(0))), ", "
    )
    return F.when(
        count > 1, F.concat(leading_items, F.lit(" and "), last_item)
    ).otherwise(last_item)


def collect_name_list(name: ColumnOrName) -> Column:
    """Aggregate a group's distinct, trimmed, non-empty names into a sorted natural-language list."""
    return format_natural_list(
        F.sort_array(F.collect_set(F.when(has_text(name), F.trim(name))))
    )
