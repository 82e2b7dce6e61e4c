"""Read messy CSV input files with headers, and write CSV output losslessly."""

import csv
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from tapline.functions import parsing
from tapline.sources.csv_records import Export, read_records
from tapline.sources.schemas import (
    OPTIONAL_COLUMNS,
    TEXT,
    create_empty_df,
    build_schema,
)

CORRUPT_RECORD_COLUMN = "set_aside_line"

# Quotes inside a field are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Maps alternative header names (lowercase) to schema column names.
HEADER_ALIASES = {"date": "holiday_date"}

# A null marker that matches no real value lets the reader distinguish null from a quoted empty string.
_NULL_SENTINEL = "\uffff<null>\uffff"


def scan_csv_sources(
    spark: SparkSession,
    exports: Sequence[Export],
    schema: StructType,
    multiline: bool = True,
    keep_infinities: bool = True,
    reserved: Sequence[str] = (),
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each CSV record into a typed `row` struct, using the header of its own file.

    Headers are matched to the schema regardless of case and order; a missing required column raises
    an error. Extra columns are appended as strings and are null for files that lack them. Duplicate
    or `reserved` names are suffixed with their position. Null tokens, unparseable numbers and
    missing trailing fields become null. A record with too many fields is corrupt: its raw text is
    returned in `set_aside_line`, which is null for valid records. `file_path` holds the source
    file. See `read_records` for `multiline` and `only`.
    """
    groups = [
        (source, _resolve_column_names(header, source, schema, reserved), records_df)
        for source in exports
        for header, records_df in read_records(spark, source, multiline, only)
    ]
    if not groups:
        return create_empty_df(
            spark,
            build_schema(row=schema, **{CORRUPT_RECORD_COLUMN: TEXT}, file_path=TEXT),
        )
    source_columns = {name.lower(): name for _, names, _ in groups for name in names}
    column_types = {c.name: c.dataType for c in schema if c.name in source_columns}
    column_types |= {
        name: TEXT for name in source_columns.values() if name not in column_types
    }

    def parse_records(
        source: Export, names: list[str], records_df: DataFrame
    ) -> DataFrame:
        fields = {
            name.lower(): f"field_{position}" for position, name in enumerate(names)
        }
        ddl_schema = ", ".join(f"{field} string" for field in fields.values())
        parsed_fields = F.from_csv(
            "record", ddl_schema, {**CSV_OPTIONS, "sep": source.separator}
        )
        raw_cols = {name: F.col("fields")[field] for name, field in fields.items()}
        typed_cols = [
            _cast_field(
                raw_cols.get(name.lower(), F.lit("")), data_type, keep_infinities
            ).alias(name)
            for name, data_type in column_types.items()
        ]
        corrupt_record = F.when(
            _has_extra_fields(source.separator, len(names)), F.col("record")
        )
        return records_df.withColumn("fields", parsed_fields).select(
            F.struct(*typed_cols).alias("row"),
            corrupt_record.alias(CORRUPT_RECORD_COLUMN),
            "file_path",
        )

    return reduce(DataFrame.union, (parse_records(*group) for group in groups))


def select_parsed_rows(scanned_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the valid rows from `scan_csv_sources`, plus any columns derived from `file_path`."""
    return scanned_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull()).select(
        "row.*", *extra_cols
    )


def select_corrupt_records(scanned_df: DataFrame) -> DataFrame:
    """Return the records from `scan_csv_sources` that have too many fields, with their file paths."""
    return scanned_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNotNull()).select(
        "file_path", CORRUPT_RECORD_COLUMN
    )


def observe_corrupt_count(scanned_df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable giving its corrupt count after the first action."""
    observation = Observation()
    return (
        scanned_df.observe(observation, F.count(CORRUPT_RECORD_COLUMN).alias("lines")),
        lambda: observation.get["lines"],
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a small CSV file with a header as string columns, preserving row order."""
    return spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True)


def with_inferred_types(scanned_df: DataFrame) -> DataFrame:
    """Infer the column types of a schemaless scan from all values: long, then double, then string.

    All-null columns remain strings.
    """
    raw_cols = {
        name: F.col("row")[name] for name in scanned_df.schema["row"].dataType.names
    }
    if not raw_cols:
        raise ValueError("there is no header to take the columns from")
    candidate_casts = [
        (parsing.parse_integer(raw_col, "long"), parsing.parse_double(raw_col), raw_col)
        for raw_col in raw_cols.values()
    ]
    valid_df = scanned_df.filter(F.col(CORRUPT_RECORD_COLUMN).isNull())
    non_null_counts = valid_df.agg(
        *[F.array(*map(F.count, casts)) for casts in candidate_casts]
    ).first()
    inferred_cols = [
        casts[counts.index(counts[-1]) if counts[-1] else -1].alias(name)
        for name, casts, counts in zip(raw_cols, candidate_casts, non_null_counts)
    ]
    return scanned_df.withColumn("row", F.struct(*inferred_cols))


def write_csv(
    df: DataFrame,
    path: str,
    header_names: Mapping[str, str] | None = None,
    partition_cols: Sequence[str] = (),
) -> None:
    """Write CSV part files with headers. For sorted input, file name order matches row order.

    Values are written verbatim, including whitespace. `header_names` renames columns in the header.
    """
    writer = df.withColumnsRenamed(dict(header_names or {})).write.options(
        **CSV_OPTIONS
    )
    writer.partitionBy(*partition_cols).csv(path, mode="overwrite")


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `write_csv` output back losslessly; `NA` and empty strings are not treated as null."""
    reader = spark.read.options(**CSV_OPTIONS, recursiveFileLookup="true")
    file_schema = build_schema(
        **{(header_names or {}).get(c.name, c.name): c.dataType for c in schema}
    )
    df = reader.csv(
        path, file_schema, multiLine=True, lineSep="\n", nullValue=_NULL_SENTINEL
    )
    return df.toDF(*schema.names)


def quoted_col(name: str) -> Column:
    """Return a column reference, backtick-quoted so the name may contain dots or special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def _resolve_column_names(
    header: str, source: Export, schema: StructType, reserved: Sequence[str]
) -> list[str]:
    """Return a unique name for each header field, using the schema column name where one matches."""
    names: dict[str, str] = {}
    for position, raw_name in enumerate(
        next(csv.reader([header], delimiter=source.separator)), 1
    ):
        normalized = raw_name.strip().lower()
        matches = [
            name
            for name in (normalized, HEADER_ALIASES.get(normalized))
            if name in schema.names
        ]
        name = matches[0] if matches else raw_name or f"column_{position}"
        while name.lower() in (*names, *reserved):
            name = f"{name}_{position}"
        names[name.lower()] = name
    if missing := set(schema.names) - set(names) - set(OPTIONAL_COLUMNS):
        raise ValueError(
            f"the header {header!r} in {source.path} lacks {sorted(missing)}"
        )
    return list(names.values())


def _cast_field(raw_col: Column, data_type: DataType, keep_infinities: bool) -> Column:
    if isinstance(data_type, StringType):
        return parsing.null_if_token(raw_col)
    if isinstance(data_type, IntegralType):
        return parsing.parse_integer(raw_col, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        number = parsing.parse_double(raw_col)
        return number if keep_infinities else parsing.finite_or_null(number)
    return raw_col.try_cast(data_type)


def _has_extra_fields(separator: str, n_fields: int) -> Column:
    """Check whether `record` has too many separators, ignoring those inside quoted fields."""

    def has_extra_separators(text: Column) -> Column:
        return F.octet_length(
            F.substring_index(text, separator, n_fields)
        ) < F.octet_length(text)

    quoted_field_pattern = rf'(?<![^\x{{{ord(separator):x}}}])(?:"[^"]*")++'
    unquoted = F.regexp_replace("record", quoted_field_pattern, "")
    return has_extra_separators(F.col("record")) & has_extra_separators(unquoted)
