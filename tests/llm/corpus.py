"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    *"row node cell tile side count copies copy start stop length spans version anchor".split(),
    *"digest fingerprint component_id score label size key weight words turn unit ids".split(),
    *"position loss vector is_query is_training judgement sequence_id n_rows odd.name".split(),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  padded\u00a0with\u2003odd \x1c spaces \x85 ",
    "ÄÖÜ İstanbul ß 東京 🙂 \x00 nul",
]

_SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ré ñu ta te ti to".split()
_WORDS = [a + b for a in _SYLLABLES for b in _SYLLABLES]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of nonsense words, deterministically for a given seed."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [40, 4, 1], k=n_words)
    return "".join(rng.choice(_WORDS) + separator for separator in separators).rstrip()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and `extra_schema`, then apply `with_conflicting_columns`."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(table(spark, schema, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to three partitions and add a dummy column for each missing conflicting name."""
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.coalesce(3).select("*", *extra_cols)


def brute_force_component_ids(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list:
    """Return the minimum ID in each index's connected component by checking all pairs of indexes."""
    components = [{index} for index in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
