"""Format conversations for training using a declarative template and a finite-state machine.

The template defines the roles allowed in each state, the prefix and suffix of each role's text, and
the loss mask. Turns are sorted by Spark and streamed through the state machine.

A conversation too long for one task is range-partitioned and materialized. Each range first
computes its end state for every possible start state. These small transition tables determine the
entry state of each range, so all ranges can then be encoded in parallel.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapline.llm.columns import text_or_empty
from tapline.operators.skew import small_lookup_join, split_hot_keys
from tapline.sources.scratch import materialize

_ESCAPE_PREFIX = "&#"
_ESCAPE_PATTERN = re.compile(r"&#(\d+);")
_BATCH_ROWS, _BATCH_CHARS = 10_000, 4 << 20

_SEGMENT_SCHEMA = (
    "conv_id long, position long, role string, text string, loss boolean, error string"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, is_valid boolean, first_error string"
)


@dataclass(frozen=True)
class RoleFormat:
    """The control strings around a role's text, and the loss mask flags for its text and suffix."""

    prefix: str
    suffix: str
    text_loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format and the valid role sequences.

    The state machine begins in `start`, follows `transitions` (state, role -> state) and should end
    in an `accepting` state. A role missing from `roles` is formatted as `other_role[0]`, the role
    name, `other_role[1]`, the text and `other_role[2]`.
    """

    opening: str
    roles: Mapping[str, RoleFormat]
    other_role: tuple[str, str, str]
    start: str
    transitions: Mapping[tuple[str, str], str]
    accepting: frozenset[str]

    def __post_init__(self):
        openers = [
            self.opening,
            *self.other_role[:2],
            *(fmt.prefix for fmt in self.roles.values()),
        ]
        closers = {self.other_role[2], *(fmt.suffix for fmt in self.roles.values())}
        if len(self.controls) < len(openers) + len(closers):
            raise ValueError("only the strings that close a turn may be shared")
        for control in self.controls:
            if not control or "&" in control or control[0] in "#;0123456789":
                raise ValueError(f"{control!r} cannot be told from escaped text")
            if any(
                other != control and other.startswith(control)
                for other in self.controls
            ):
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def controls(self) -> set[str]:
        """All control strings used by the template."""
        delimiters = (
            part for fmt in self.roles.values() for part in (fmt.prefix, fmt.suffix)
        )
        return {self.opening, *self.other_role, *delimiters}


# An optional system turn, then alternating user and assistant turns, ending with the assistant.
INSTRUCTION_TEMPLATE = ChatTemplate(
    opening="<s>",
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", text_loss=True),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    start="new",
    transitions={
        ("new", "system"): "briefed",
        ("new", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
    accepting=frozenset({"answered"}),
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations as segments: `conv_id`, `position`, `role`, `text`, `loss`, `error`.

    Concatenating the texts by position gives the formatted conversation. Control strings inside a
    turn are escaped by replacing their first character with `&#<code point>;`.

    No rows are dropped. An invalid transition sets `error` on the turn's first segment, and a
    conversation that ends in a non-accepting state gets a final empty segment with an `error`.
    Rows are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows count
    as separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    regular, hot = _build_segments(turns, template)
    return regular if hot is None else regular.union(hot)


def verify_round_trip(
    segments: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Verify a dataset by parsing the formatted text and summarizing each conversation.

    `n_turns` and `turns_sha256` (over role, newline, text, newline) are derived from the text only.
    `loss_chars` and `loss_sha256` cover the unescaped text included in the loss. The remaining
    columns are `formatted_chars`, `is_valid` and `first_error`. Partial digests cannot be merged,
    so each conversation is streamed through a single task, one turn at a time.
    """
    return _summarize_conversations(
        _repartition_and_sort(segments, ["conv_id"], ["position"]), template
    )


def format_and_verify(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Run `format_chats` then `verify_round_trip`, without shuffling already sorted segments."""
    regular, hot = _build_segments(turns, template)
    summaries = _summarize_conversations(regular, template)
    return (
        summaries if hot is None else summaries.union(verify_round_trip(hot, template))
    )


class ChatCodec:
    """Encodes turns as segments and decodes formatted text back into turns."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        controls = sorted(template.controls)
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")
        # A partial control string at the end of a text could be completed by the next segment.
        prefixes = sorted(
            {control[:n] for control in controls for n in range(1, len(control))}
        )
        patterns = [
            *map(re.escape, [_ESCAPE_PREFIX, *controls]),
            *(re.escape(s) + r"\Z" for s in prefixes),
        ]
        first_chars = re.escape(
            "".join(sorted({control[0] for control in [_ESCAPE_PREFIX, *controls]}))
        )
        self._risky = re.compile(
            f"[{first_chars}](?<=(?={'|'.join(patterns)}).)", re.DOTALL
        )
        self._state_after = {
            role: state for (_, role), state in template.transitions.items()
        }

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """Return the next state and whether the transition is valid.

        After an invalid transition, the machine recovers to the role's usual target state.
        """
        next_state = self._template.transitions.get((state, role))
        return next_state or self._state_after.get(role, state), next_state is not None

    def write(
        self,
        turns: Iterable[tuple[str, str]],
        state: str | None = None,
        turns_before: int = 0,
        is_last: bool = True,
    ) -> Iterator[tuple]:
        """Yield the position, role, text, loss flag and error of each segment.

        `turns` is either a full conversation or a range of one that starts in `state`.
        """
        template = self._template
        state = state or self._template.start
        turn_number = turns_before
        if not turns_before:
            yield 0, None, template.opening, False, None
        for turn_number, (role, text) in enumerate(turns, start=turns_before + 1):
            next_state, is_valid = self.step(state, role)
            error = (
                None
                if is_valid
                else f"turn {turn_number}: {role!r} may not speak in state {state!r}"
            )
            state = next_state
            fmt = template.roles.get(role) or self._other_format(role)
            yield 3 * turn_number - 2, role, fmt.prefix, False, error
            yield 3 * turn_number - 1, role, self.escape(text), fmt.text_loss, None
            yield 3 * turn_number, role, fmt.suffix, fmt.suffix_loss, None
        if is_last and state not in template.accepting:
            yield 3 * turn_number + 1, None, "", False, f"the conversation stops in state {state!r}"

    def read(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse formatted text, whole or in segments, and yield each turn's role and text."""
        role_by_prefix = {
            fmt.prefix: role for role, fmt in self._template.roles.items()
        }
        name_start, name_end, _ = self._template.other_role
        role, content = "", ""
        for chunk in chunks:
            first, *rest = self._control.split(chunk)
            content += first
            for control, next_content in zip(rest[::2], rest[1::2]):
                if control in role_by_prefix or control == name_end:
                    role = role_by_prefix.get(control, unescape(content))
                elif control not in (self._template.opening, name_start):
                    yield role, unescape(content)
                content = next_content

    def escape(self, text: str) -> str:
        """Escape the control strings in the text; `unescape` restores the original."""
        return self._risky.sub(lambda match: f"{_ESCAPE_PREFIX}{ord(match[0])};", text)

    def _other_format(self, role: str) -> RoleFormat:
        name_start, name_end, suffix = self._template.other_role
        return RoleFormat(name_start + self.escape(role) + name_end, suffix)


def unescape(text: str) -> str:
    """Restore text that was escaped by `ChatCodec.escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def _build_segments(
    turns: DataFrame, template: ChatTemplate
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sorted segments of regular conversations, and the segments of hot keys, if any."""
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    df = turns.select(
        F.col("conv_id").cast("long"), "turn", role, text_or_empty().alias("text")
    )
    split = split_hot_keys(df, ["conv_id"])
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]

    def encode(parts: DataFrame, keys: list[str]) -> DataFrame:
        sorted_df = _repartition_and_sort(parts, keys, sort_cols).select(
            *keys, "role", "text"
        )
        return _map_groups(
            sorted_df,
            len(keys),
            partial(_encode_segments, template=template),
            _SEGMENT_SCHEMA,
        )

    if split.hot is None:
        return encode(df, ["conv_id"]), None
    ranges = split.hot.repartitionByRange("conv_id", *sort_cols)
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))
    entry_states = materialize(_compute_entry_states(ranges, sort_cols, template))
    ranges_with_state = small_lookup_join(
        ranges, entry_states, ["conv_id", "range"], null_safe=True
    )
    range_keys = ["conv_id", "state", "turns_before", "is_last"]
    return encode(split.regular, ["conv_id"]), encode(ranges_with_state, range_keys)


def _encode_segments(parts: Iterable, template: ChatTemplate) -> Iterator[tuple]:
    codec = ChatCodec(template)
    for (conv_id, *entry_args), turns in parts:
        for segment in codec.write(turns, *entry_args):
            yield conv_id, *segment


def _compute_entry_states(
    ranges: DataFrame, sort_cols: list[Column | str], template: ChatTemplate
) -> DataFrame:
    """Compute the entry `state`, `turns_before` and `is_last` for each range of a conversation."""
    states = sorted({template.start, *template.transitions.values()})

    def compute_transitions(parts: Iterable) -> Iterator[tuple]:
        codec = ChatCodec(template)
        for key, roles in parts:
            end_states, n_turns = states, 0
            for (role,) in roles:
                end_states, n_turns = [
                    codec.step(state, role)[0] for state in end_states
                ], n_turns + 1
            yield *key, n_turns, list(zip(states, end_states))

    roles = _repartition_and_sort(ranges, ["conv_id", "range"], sort_cols).select(
        "conv_id", "range", "role"
    )
    schema = "conv_id long, range int, n_turns long, moves map<string, string>"
    window = Window.partitionBy("conv_id").orderBy("range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = F.collect_list("moves").over(preceding)
    start = F.lit(template.start)
    return _map_groups(roles, 2, compute_transitions, schema).select(
        "conv_id",
        "range",
        F.aggregate(
            transitions, start, lambda state, transition: transition[state]
        ).alias("state"),
        F.coalesce(F.sum("n_turns").over(preceding), F.lit(0)).alias("turns_before"),
        F.lead("range").over(window).isNull().alias("is_last"),
    )


def _summarize_conversations(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    def summarize(conversations: Iterable) -> Iterator[tuple]:
        codec = ChatCodec(template)
        for key, conv_segments in conversations:
            yield *key, *_summarize_conversation(conv_segments, codec)

    return _map_groups(
        segments.select("conv_id", "text", "loss", "error"),
        1,
        summarize,
        _SUMMARY_SCHEMA,
    )


def _summarize_conversation(segments: Iterable[tuple], codec: ChatCodec) -> tuple:
    turns_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_error = None

    def iter_texts_and_update_stats() -> Iterator[str]:
        nonlocal loss_chars, formatted_chars, first_error
        for text, loss, error in segments:
            formatted_chars, first_error = (
                formatted_chars + len(text),
                first_error or error,
            )
            if loss:
                loss_text = unescape(text)
                loss_chars += len(loss_text)
                loss_digest.update(loss_text.encode())
            yield text

    for role, text in codec.read(iter_texts_and_update_stats()):
        n_turns += 1
        turns_digest.update(f"{role}\n{text}\n".encode())
    digests = turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest()
    return n_turns, *digests, formatted_chars, first_error is None, first_error


def _repartition_and_sort(
    df: DataFrame, keys: list[str], sort_cols: list[Column | str]
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)


def _map_groups(
    df: DataFrame, n_keys: int, func: Callable[[Iterable], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream sorted rows through `func` as (key, rows) groups, keyed by the leading columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        by_key = groupby(records, lambda row: row[:n_keys])
        groups = ((key, (row[n_keys:] for row in group)) for key, group in by_key)
        buffer, n_chars = [], 0
        for row in func(groups):
            buffer.append(row)
            n_chars += sum(len(value) for value in row if isinstance(value, str))
            if len(buffer) >= _BATCH_ROWS or n_chars >= _BATCH_CHARS:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, n_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
