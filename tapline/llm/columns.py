"""Column helpers for reading text and vectors from the operators' input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long, `text` as non-null UTF-8 bytes, and any extra columns."""
    text = text_or_empty().cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text, *extra_cols)


def words(text: Column) -> Column:
    """Split the text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def zero_pad(vector: Column, width: int) -> Column:
    """Right-pad the vector with zeros to the given width."""
    return F.concat(vector, F.array_repeat(F.lit(0), width - F.size(vector)))
