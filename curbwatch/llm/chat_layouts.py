"""Normalise chat records to canonical turns, detecting each layout by its schema fingerprint.

Datasets store conversations in many formats, each declared by a ``ChatLayout``. The hash of a
record's nested field paths selects its layout, so nothing is inferred from values and a new
dataset only needs a layout declaration. Uses only built-in Spark functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    map_entries,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from curbwatch.llm.columns import let, null_to_empty, with_struct_fields
from curbwatch.operators.joins import join_group_aggregates
from curbwatch.workspace import materialize

# Objects and arrays nested deeper than this are treated as leaf values.
_MAX_JSON_DEPTH = 6
# Dataset-specific names for the user and assistant roles.
_ROLE_ALIASES = (
    ("human", "user"),
    ("prompter", "user"),
    ("gpt", "assistant"),
    ("bot", "assistant"),
)


@dataclass(frozen=True)
class SingleTurnSource:
    """Extracts one turn with a fixed ``role`` and the text at a dotted ``path``.

    Any text at ``more`` is appended after a blank line. An empty ``optional`` turn is omitted.
    """

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if it is omitted."""
        text = _extract_text(record, self.path)
        if self.more:
            text = concat_ws(
                "\n\n", text, nullif(_extract_text(record, self.more), lit(""))
            )
        turns = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageArraySource:
    """Extracts a turn per element of the array at ``path``, via its ``role`` and ``text`` paths."""

    path: str
    role: str
    text: str
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def required_paths(self) -> set[str]:
        """The field paths that a record must have."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Return the turns in array order."""

        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            alias_cases = (
                when(role == alias, canonical) for alias, canonical in self.aliases
            )
            return _turn_struct(
                coalesce(*alias_cases, role), _extract_text(message, self.text)
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """A named chat record format, defined by an ordered sequence of turn sources."""

    name: str
    sources: tuple[SingleTurnSource | MessageArraySource, ...]

    @property
    def required_paths(self) -> set[str]:
        """The field paths that identify the layout."""
        return set().union(*(source.required_paths for source in self.sources))


_SYSTEM_TURN = SingleTurnSource("system", "system", optional=True)

LAYOUTS = (
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageArraySource("messages", "role", "content"))
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageArraySource("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    ChatLayout(
        "thread",
        (
            MessageArraySource(
                "thread.posts", "author.role", "body.text", _ROLE_ALIASES
            ),
        ),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "prompt"),
            SingleTurnSource("assistant", "completion"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "question"),
            SingleTurnSource("assistant", "answer"),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            SingleTurnSource("user", "instruction", more="input"),
            SingleTurnSource("assistant", "output"),
        ),
    ),
)


def normalise_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    The fingerprint covers only paths required by some layout, so metadata fields, key order and
    value types don't affect it. A null role or text becomes an empty string. Null, malformed,
    unrecognised and mixed-layout records are kept with a null layout and null turns.
    """
    by_fingerprint = {
        _schema_fingerprint(layout.required_paths): layout for layout in layouts
    }
    if len(by_fingerprint) < len(layouts):
        raise ValueError("two layouts require the same fields")
    known_paths = lit(
        sorted(set().union(*(layout.required_paths for layout in layouts)))
    )

    def apply_layout(record: Column, fingerprint: Column) -> Column:
        def select_by_layout(to_column: Callable[[ChatLayout], Column]) -> Column:
            cases = by_fingerprint.items()
            return coalesce(
                *(when(fingerprint == key, to_column(layout)) for key, layout in cases)
            )

        def extract_turns(layout: ChatLayout) -> Column:
            return concat(*(source.turns(record) for source in layout.sources))

        return struct(
            fingerprint.alias("fingerprint"),
            select_by_layout(lambda layout: lit(layout.name)).alias("layout"),
            select_by_layout(extract_turns).alias("turns"),
        )

    def normalise_record(record: Column) -> Column:
        paths = sort_array(array_intersect(field_paths(record), known_paths))
        return let(
            md5(array_join(paths, "\n")), lambda digest: apply_layout(record, digest)
        )

    return with_struct_fields(records, let(try_parse_json(column), normalise_record))


def collect_turns(df: DataFrame, turns_per_segment: int | None = None) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into a ``turns`` array per ``conv_id``.

    Rows are ordered by turn (nulls last), role and text. Duplicates are kept, a null role or text
    becomes an empty string, and rows with a null id form one conversation.

    With ``turns_per_segment``, turn numbers are bucketed into one row per ``segment``, which
    spreads very long conversations across tasks. Concatenating the formatted segments gives the
    same text as formatting the whole conversation.
    """
    group_keys = [col("conv_id")]
    if turns_per_segment:
        group_keys.append(floor(col("turn") / turns_per_segment).alias("segment"))
    content = _turn_struct(null_to_empty("role"), null_to_empty("text")).alias(
        "content"
    )
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", content))
    )
    return df.groupBy(*group_keys).agg(sorted_turns["content"].alias("turns"))


def collect_turns_bounded(df: DataFrame, most_turns: int = 1024) -> DataFrame:
    """Run ``collect_turns`` with at most ``most_turns`` turns per row, regardless of numbering.

    A conversation within the limit yields one row with a null ``segment``. A longer one is sorted
    across tasks and split into segments with increasing but non-consecutive numbers. Empty input
    yields empty output.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = struct("conv_id").alias("chat")
    text_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    df = df.select(join_key, "conv_id", "turn", *text_cols)
    oversized_df = df.groupBy("chat").count().filter(col("count") > most_turns)
    oversized_df = materialize(oversized_df, "long-chats")
    null_segment = lit(None).cast("long").alias("segment")
    if oversized_df.isEmpty():
        return collect_turns(df).select("conv_id", null_segment, "turns")

    df = join_group_aggregates(df, oversized_df, ["chat"], how="left")
    within_limit = col("count").isNull()
    # Break ties on the source partition id so the sort can also distribute exact duplicates.
    sorted_df = df.filter(~within_limit).withColumn("origin", spark_partition_id())
    sorted_df = sorted_df.orderBy(
        "conv_id", asc_nulls_last("turn"), "role", "text", "origin"
    )
    # Materialize the generated ids before use so that task retries can't change them.
    turn_id = monotonically_increasing_id().alias("turn")
    numbered_df = materialize(
        sorted_df.select("conv_id", turn_id, "role", "text"), "numbered-turns"
    )
    unsegmented_df = collect_turns(df.filter(within_limit)).select(
        "conv_id", null_segment, "turns"
    )
    return unsegmented_df.unionByName(collect_turns(numbered_df, most_turns))


def count_records_by_schema(
    records: DataFrame, column: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records by their set of field ``paths`` and matching ``layout``.

    Rows with a null layout identify schemas that still need a layout declaration.
    """
    paths = let(try_parse_json("record"), field_paths).alias("paths")
    normalised_df = normalise_turns(
        records.select(col(column).alias("record")), layouts=layouts
    )
    return normalised_df.groupBy(paths, "layout").count()


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant, such as ``messages[].role``."""
    paths = array_distinct(_leaf_paths(record))
    return sort_array(transform(paths, lambda path: regexp_replace(path, r"^\.", "")))


def _leaf_paths(record: Column) -> Column:
    """Return the path to each leaf by expanding objects and arrays one level at a time."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements, lambda element: make_node(concat(path, lit("[]")), element)
            ),
            array(make_node(path, lit(None).cast("variant"))),
        )

    root = array(make_node(lit(""), record)).cast(
        "array<struct<path: string, value: variant>>"
    )
    levels = sequence(lit(1), lit(_MAX_JSON_DEPTH))
    leaves = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, expand_node))
    )
    return leaves["path"]


def _schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _extract_text(value: Column, path: str) -> Column:
    return null_to_empty(try_variant_get(value, f"$.{path}", "string"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
