"""Split CSV files into records with multiple tasks per file, even when fields contain newlines.

A first pass finds each file's header and checks whether any line ends inside quotes. In most files
none does, so each line is a record. For the rest, each file block computes how its lines change
the quote state (inside or outside quotes). A running aggregate over one row per block then gives
the starting state of the next block, and the lines of each multiline record are merged.
"""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tapline.operators.skew import small_lookup_join
from tapline.sources.scratch import materialize

# A quote left open for more lines than this, or until end of file, is treated as unmatched.
MAX_RECORD_LINES = 1000

_BLOCK_KEYS = ["file_path", "block"]

# A separator and quote that never occur in the data make Spark's CSV reader return whole data lines.
_LINE_READER_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\uffff\ufffe",
    "quote": "\ufffe",
}


@dataclass(frozen=True)
class Export:
    """A CSV file or directory, with its separator and encoding (UTF-8 or single-byte)."""

    path: str
    separator: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        charmap = self.letters()
        if charmap and (
            len(charmap) != 256 or charmap[:128] != bytes(range(128)).decode()
        ):
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor ASCII with one more byte each"
            )

    def letters(self) -> str | None:
        """Return the characters that the 256 byte values decode to, or None for UTF-8."""
        if codecs.lookup(self.encoding).name.startswith("utf-8"):
            return None
        return bytes(range(256)).decode(self.encoding, "replace")


def read_records(
    spark: SparkSession,
    source: Export,
    multiline: bool,
    only: Sequence[str] | None = None,
) -> list[tuple[str, DataFrame]]:
    """Return (header line, DataFrame) pairs, each DataFrame with `file_path` and `record` columns.

    Lines are split on line feeds only. Trailing carriage returns are stripped and blank records are
    skipped. If `multiline` is false, each line is a record. `only` limits the read to the given files.
    """
    paths = (
        [source.path]
        if only is None
        else [re.sub(r"[][*?{}\\]", r"\\\g<0>", p) for p in only]
    )
    lines_df = _read_lines(spark, paths, source)
    is_header_candidate = (F.col("block") == 0) & _is_non_blank(F.col("line"))
    headers_df = lines_df.groupBy("file_path").agg(
        _strip_carriage_return(
            F.min_by("line", F.when(is_header_candidate, F.col("number")))
        ),
        F.array_max(
            F.collect_set(_ends_in_open_quote(F.col("line"), source) & F.lit(multiline))
        ),
    )
    file_groups: dict[tuple[str, bool], list[str]] = {}
    for file_path, header, is_multiline in headers_df.dropna().collect():
        file_groups.setdefault((header, is_multiline), []).append(file_path)

    record_groups = []
    for (header, is_multiline), group_paths in sorted(file_groups.items()):
        file_filter = (
            F.col("_metadata.file_path").isin(group_paths)
            if len(file_groups) > 1
            else F.lit(True)
        )
        if is_multiline:
            records_df = _merge_multiline_records(
                _read_lines(spark, paths, source, file_filter), source
            )
        else:
            records_df = _read_data_lines(spark, paths, source, file_filter)
        record_groups.append(
            (
                header,
                records_df.withColumn(
                    "record", _strip_carriage_return(F.col("record"))
                ),
            )
        )
    return record_groups


def _read_lines(
    spark: SparkSession,
    paths: list[str],
    source: Export,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read all lines, with the offset of their file split (`block`) and their order within it."""
    df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    latin1_text = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    line = (
        _transcode_from_latin1(latin1_text, source)
        if source.letters()
        else F.make_valid_utf8("value")
    )
    start = F.col("_metadata.file_block_start")
    length = F.col("_metadata.file_block_length")
    return (df if file_filter is None else df.filter(file_filter)).select(
        "_metadata.file_path",
        start.alias("block"),
        (start + length).alias("next_block"),
        F.monotonically_increasing_id().alias("number"),
        line.alias("line"),
    )


def _read_data_lines(
    spark: SparkSession, paths: list[str], source: Export, file_filter: Column
) -> DataFrame:
    reader = spark.read.options(**_LINE_READER_OPTIONS, recursiveFileLookup="true")
    df = reader.csv(
        paths, "line string", encoding="ISO-8859-1" if source.letters() else "UTF-8"
    )
    record = _transcode_from_latin1(F.col("line"), source).alias("record")
    return df.filter(file_filter).select("_metadata.file_path", record)


def _merge_multiline_records(lines_df: DataFrame, source: Export) -> DataFrame:
    """Reassemble the data records of files in which a record may span multiple lines."""
    line = F.col("line")
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("number")
    opens_quote, stays_quoted = (
        _ends_in_open_quote(text, source) for text in (line, F.concat(F.lit('"'), line))
    )
    is_header = (F.col("block") == 0) & (
        F.count_if(_is_non_blank(line)).over(block_window) <= 1
    )
    transitions = {
        "flips": (opens_quote & ~stays_quoted).cast("int"),
        "sets": F.when(opens_quote == stays_quoted, opens_quote.cast("int")),
    }
    data_df = (
        lines_df.withColumn("is_header", is_header)
        .filter("NOT is_header")
        .withColumns(transitions)
    )
    data_df = materialize(_accumulate_quote_state(data_df, block_window))

    file_window = Window.partitionBy("file_path").orderBy("block")
    blocks_df = data_df.groupBy(_BLOCK_KEYS).agg(
        *(F.max_by(name, "number").alias(name) for name in transitions)
    )
    start_state = (
        F.lag(F.coalesce("sets", "flips"), 1, 0).over(file_window).alias("start")
    )
    start_states_df = materialize(
        _accumulate_quote_state(blocks_df, file_window).select(
            *_BLOCK_KEYS, start_state
        )
    )
    end_state = F.coalesce("sets", (F.col("start") + F.col("flips")) % 2)
    states_df = small_lookup_join(data_df, start_states_df, _BLOCK_KEYS).withColumn(
        "ends", end_state == 0
    )

    # Key each record by the block it ends in and the number of earlier records ending in that block.
    ends_record = F.col("ends")
    n_ended = F.count_if("ends").over(block_window)
    crosses_block = ~ends_record & (
        n_ended == F.count_if("ends").over(Window.partitionBy(_BLOCK_KEYS))
    )
    current_key = F.array("block", n_ended - ends_record.cast("long"))
    next_key = F.array("next_block", F.lit(0))
    begins_record = F.coalesce(
        F.lag(ends_record).over(block_window), F.col("start") == 0
    )
    keyed_df = states_df.withColumns(
        {
            "begins": begins_record,
            "key": F.when(crosses_block, next_key).otherwise(current_key),
        }
    )
    exceeds_max_lines = (
        F.count("*").over(Window.partitionBy(*_BLOCK_KEYS, "key")) > MAX_RECORD_LINES
    )
    keyed_df = materialize(
        keyed_df.withColumn(
            "is_record", (F.col("begins") & ends_record) | exceeds_max_lines
        )
    )

    fragments = F.array_sort(
        F.collect_list(F.struct("block", "number", "line", "begins", "ends"))
    )
    is_complete = fragments[0]["begins"] & F.element_at(fragments, -1)["ends"]
    record_texts = F.when(
        is_complete, F.array(F.array_join(fragments["line"], "\n"))
    ).otherwise(fragments["line"])
    merged_df = (
        keyed_df.filter("NOT is_record")
        .groupBy("file_path", "key")
        .agg(record_texts.alias("texts"))
    )
    records_df = merged_df.select("file_path", F.explode("texts").alias("record"))
    records_df = records_df.union(
        keyed_df.filter("is_record").select("file_path", line)
    )
    return records_df.filter(_is_non_blank(F.col("record")))


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition through that row.

    A row either sets the state to 0 or 1 (`sets`), or optionally toggles it (`flips`).
    """
    parity_df = df.withColumn("flips", F.sum("flips").over(window) % 2)
    base_state = F.last(F.col("sets") + F.col("flips"), ignorenulls=True).over(window)
    return parity_df.withColumn("sets", (base_state + F.col("flips")) % 2)


def _ends_in_open_quote(line: Column, source: Export) -> Column:
    """Check whether the line ends inside a quoted field. A quote only opens at the start of a field."""
    sep_pattern = rf"\x{{{ord(source.separator):x}}}"
    open_quote_pattern = r'"(?:[^"]++|"")*+'
    field_pattern = rf'(?:{open_quote_pattern}"|(?!"))[^{sep_pattern}]*+'
    return line.contains('"') & line.rlike(
        rf"\A(?:{field_pattern}{sep_pattern})*+{open_quote_pattern}\z"
    )


def _transcode_from_latin1(text: Column, source: Export) -> Column:
    """Reinterpret text that was decoded as Latin-1 using the source's actual encoding."""
    replacements = {
        chr(byte): char
        for byte, char in enumerate(source.letters() or "")
        if chr(byte) != char
    }
    return (
        F.translate(text, "".join(replacements), "".join(replacements.values()))
        if replacements
        else text
    )


def _is_non_blank(text: Column) -> Column:
    return F.length(F.btrim(text, F.lit(" \t\r"))) > 0


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
