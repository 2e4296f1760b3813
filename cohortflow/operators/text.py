"""Operators for splitting delimited strings into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DELIMITER_LENGTH = 50


def split_to_rows(df: DataFrame, text_col: str, delimiter: str) -> DataFrame:
    """Split a string column into one row per token, replacing it with `value` and a 1-based position `seq`.

    The delimiter is matched literally. Empty tokens are kept, so joining the tokens restores the original string.
    Null input produces no rows.
    """
    if not 1 <= len(delimiter) <= MAX_DELIMITER_LENGTH:
        raise ValueError(
            f"the delimiter must have 1 to {MAX_DELIMITER_LENGTH} characters"
        )
    escaped_delimiter = "".join(rf"\x{{{ord(character):x}}}" for character in delimiter)
    other_cols = [name for name in df.columns if name != text_col]
    tokens = df.select(
        *other_cols,
        F.posexplode(F.split(text_col, escaped_delimiter)).alias("seq", "value"),
    )
    return tokens.withColumn("seq", F.col("seq") + 1)
