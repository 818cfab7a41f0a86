"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct

# A word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str = "text") -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def has_words(text: Column | str = "text") -> Column:
    """Return whether the text contains at least one word."""
    return text_or_empty(text).rlike(WORD_PATTERN)


def text_digest(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes. An 8-byte digest would collide on a large corpus."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key shared only by rows with the same `doc_id` and content."""
    return make_struct(
        id=F.col("doc_id"),
        content=F.xxhash64(*content_cols, *map(F.isnull, content_cols)),
    )


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1). It is deterministic, so task retries get the same value."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that downstream filters on its fields cannot cause it to be recomputed.
    """
    inlined_fields = F.inline(F.array(struct_col))
    field_names = df.select(inlined_fields).columns
    passthrough_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"`{name}`" for name in passthrough_cols), inlined_fields)
