"""Small lookup tables applied as expressions, without a join."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `key` in `mapping`, returning `default` for null or missing keys."""
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def replace_aliases(label: Column, aliases: Mapping[str, str]) -> Column:
    """Replace exact alias matches with their canonical label, leaving other values unchanged."""
    return lookup(label, aliases, default=label)
