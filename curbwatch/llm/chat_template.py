"""Render canonical turns as a single training text with a loss mask, and parse them back.

To prevent turn injection, control strings in the content are escaped with a backslash after their
first character. Sequences that would be control strings without their backslashes are escaped too,
which makes escaping reversible. All other text is unchanged. Uses only built-in Spark functions.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from curbwatch.llm.columns import (
    let,
    null_to_empty,
    prefix_scan,
    slice_utf8,
    with_struct_fields,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    The control strings are these delimiters, stripped of whitespace, plus the ``reserved`` strings.
    Loss is computed on the text of ``trained_role`` turns.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.role_end, self.turn_end):
            if any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so a text's end could shift it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear unescaped in a rendered role or text."""
        delimiters = (self.turn_start, self.role_end, self.turn_end)
        return (*(delimiter.strip() for delimiter in delimiters), *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text`` with backslashes."""
        return regexp_replace(text, self._control_starts(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, rf"({self._control_starts()})\\", "$1")

    def render(self, turns: Column) -> Column:
        """Render ``turns`` as a struct of the ``formatted`` text and its ``loss_spans``.

        Each span covers the escaped text of a ``trained_role`` turn, with ``start`` and ``end`` in
        code points and ``byte_start`` and ``byte_end`` in UTF-8 bytes. End offsets are exclusive.
        """

        def escape_turn(turn: Column) -> Column:
            role, text = (
                self.escape(null_to_empty(turn[field])) for field in ("role", "text")
            )
            return struct(
                concat(lit(self.turn_start), role, lit(self.role_end)).alias("head"),
                text.alias("text"),
                (turn["role"] == self.trained_role).alias("trained"),
            )

        def render_turns(escaped_turns: Column) -> Column:
            formatted = array_join(transform(escaped_turns, self._whole_turn), "")
            return struct(
                formatted.alias("formatted"),
                self._spans(escaped_turns).alias("loss_spans"),
            )

        return let(transform(turns, escape_turn), render_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""
        delimiters = map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        turn_pattern = lit("(?s)" + "(.*?)".join(delimiters))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""

        def extract_span(utf8: Column, span: Column) -> Column:
            return self.unescape(slice_utf8(utf8, span["byte_start"], span["byte_end"]))

        return let(
            formatted.cast("binary"),
            lambda utf8: transform(spans, partial(extract_span, utf8)),
        )

    def _whole_turn(self, escaped_turn: Column) -> Column:
        return concat(escaped_turn["head"], escaped_turn["text"], lit(self.turn_end))

    def _spans(self, escaped_turns: Column) -> Column:
        def get_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            ends = prefix_scan(
                transform(escaped_turns, lambda turn: length_fn(self._whole_turn(turn)))
            )
            return transform(ends, lambda end: end - length_fn(lit(self.turn_end)))

        def build_span(turn: Column, ends: Column) -> Column:
            span = struct(
                (ends[0] - length(turn["text"])).alias("start"),
                ends[0].alias("end"),
                (ends[1] - octet_length(turn["text"])).alias("byte_start"),
                ends[1].alias("byte_end"),
            )
            return when(turn["trained"], span)

        char_ends = get_end_offsets(length)
        byte_ends = get_end_offsets(octet_length)
        ends = zip_with(
            char_ends, byte_ends, lambda char_end, byte_end: array(char_end, byte_end)
        )
        return F.filter(
            zip_with(escaped_turns, ends, build_span), lambda span: span.isNotNull()
        )

    def _control_starts(self) -> str:
        """Build a regex for the first character of a control string, ignoring inner backslashes."""
        return "|".join(
            re.escape(first)
            + "(?="
            + "".join(rf"\\*+{re.escape(char)}" for char in rest)
            + ")"
            for first, *rest in self.controls
        )


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` columns from ``turns``; see ``ChatTemplate.render``.

    Each row is rendered independently. A null role or text is treated as empty. An empty ``turns``
    array yields an empty string, and null ``turns`` yields nulls.
    """
    return with_struct_fields(chats, template.render(col("turns")))
