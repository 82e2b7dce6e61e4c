"""Tidying and matching of typed-in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WHITESPACE_CHARS = r"\p{IsWhite_Space}"


def strip_whitespace(text: Column) -> Column:
    """The text without outer white space of any kind; `trim` would leave tabs and the like."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_CHARS}+|(?<!{_WHITESPACE_CHARS}){_WHITESPACE_CHARS}+\z",
        "",
    )


def title_case(text: Column) -> Column:
    """Each run of cased letters capitalised, so `extra-large` gives `Extra-Large`."""
    runs = F.regexp_extract_all(text, F.lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def tidy_label(text: Column) -> Column:
    """One spelling for all the ways a label can be padded and cased. Plain ones skip the work."""
    is_tidy_already = matches_fully(text, "[A-Z][a-z]*(?: [A-Z][a-z]*)?")
    return F.when(is_tidy_already, text).otherwise(title_case(strip_whitespace(text)))


def matches_prefix(text: Column, pattern: str) -> Column:
    """Whether the text starts with a match of the regular expression; null for null."""
    return text.rlike(rf"\A(?:{pattern})")


def matches_fully(text: Column, pattern: str) -> Column:
    """Whether all of the text matches the regular expression; null for null."""
    return text.rlike(rf"\A(?:{pattern})\z")
