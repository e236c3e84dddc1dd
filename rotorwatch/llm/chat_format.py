"""Formatting conversations for training, with built-in functions alone.

The formatted text can be read back exactly, and nothing that a speaker says can pass for a marker
of the template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    flatten,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from rotorwatch.cluster import materialize
from rotorwatch.llm.arrays import bind, text_end_offsets
from rotorwatch.llm.batches import expand_struct
from rotorwatch.llm.chat_layouts import LAYOUTS, Layout, detect_layouts
from rotorwatch.operators.joins import lookup_join
from rotorwatch.operators.ordering import RunningAggregate, SlicedOrder

RECORDS_PER_PART = 4096
_SORT_COLUMNS = ("unplaced", "position", "turns")


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn is `opening`, role, `separator`, text, `closing`.

    These three and the `reserved` strings are control strings. Within a role or text, each gets a
    backslash after its first character, so `</s>` becomes `<\/s>`, which in turn becomes `<\\/s>`.
    All other text, backslashes included, stays as it is.
    """

    opening: str = "<|role|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        initials = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            is_prefix = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or is_prefix
                or initials & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} could overlap another control string or an escape"
                )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._after_initial(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, self._after_initial(r"\\"), "")

    def render(self, turns: Column) -> Column:
        """The `formatted` text of an array of turns, and the `loss_spans` that mask it.

        There is a span for the text of each turn of a learned role: `start` and exclusive `end`
        in code points, and the same in UTF-8 as `byte_start` and `byte_end`.
        """

        def escaped(turn: Column) -> Column:
            marked = lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            return struct(
                concat(*marked).alias("head"),
                self.escape(turn["text"]).alias("text"),
                turn["role"].isin(*self.learned_roles).alias("learned"),
            )

        def span(turn: Column, turn_end: Column) -> Column:
            end = turn_end["chars"] - len(self.closing)
            byte_end = turn_end["bytes"] - len(self.closing.encode())
            place = struct(
                (end - length(turn["text"])).alias("start"),
                end.alias("end"),
                (byte_end - octet_length(turn["text"])).alias("byte_start"),
                byte_end.alias("byte_end"),
            )
            return when(turn["learned"], place)

        def laid_out(safe: Column) -> Column:
            texts = transform(
                safe, lambda t: concat(t["head"], t["text"], lit(self.closing))
            )
            return struct(
                array_join(texts, "").alias("formatted"),
                array_compact(zip_with(safe, text_end_offsets(texts), span)).alias(
                    "loss_spans"
                ),
            )

        return bind(transform(turns, escaped), laid_out)

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text."""

        def turn(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.opening) + 1)))
            return struct(role.alias("role"), self.unescape(fields[1]).alias("text"))

        closed = array_remove(F.split(formatted, re.escape(self.closing)), "")
        separated = transform(
            closed, lambda each: F.split(each, re.escape(self.separator))
        )
        return transform(separated, turn)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """The original texts under a loss mask."""

        def under(data: Column, span: Column) -> Column:
            size = span["byte_end"] - span["byte_start"]
            return self.unescape(
                substring(data, span["byte_start"] + 1, size).cast("string")
            )

        return bind(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda span: under(data, span)),
        )

    def _controls(self) -> tuple[str, ...]:
        markers = (self.opening, self.separator, self.closing)
        return (*markers, *(each for each in self.reserved if each not in markers))

    def _after_initial(self, pattern: str) -> str:
        """Match `pattern` just after the first character of a control string, escaped or not."""
        rests: dict[str, list[str]] = {}
        for control in self._controls():
            rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
        return "|".join(
            rf"(?<={initial}){pattern}(?=\\*+(?:{'|'.join(endings)}))"
            for initial, endings in rests.items()
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    part_records: int = RECORDS_PER_PART,
    key: str = "conv_id",
    position: str | None = "turn",
    record: str = "record",
) -> DataFrame:
    """Each conversation's `key`, `part`, `n_turns`, `formatted` text and `loss_spans`.

    A conversation is the records with one key, null being a key too, in the order of their integer
    `position`, null coming last. Each record gives the turns that its layout declares. `layouts`
    lists those that were met, and `n_unrecognised` counts the records that had none. Repeated
    records are all kept. Those that tie on position, as all do without that column, follow their
    roles and texts.

    A conversation of over `part_records` records comes in `n_parts` parts of at most so many, so
    that no task gathers it whole. Joined in order from part 0, they are the conversation.
    """
    if part_records < 1:
        raise ValueError("a part holds at least one record")
    rows = records.select(
        # Within a struct, a null key joins like any other.
        struct(col(key).alias("value")).alias("key"),
        (col(position) if position else lit(0)).cast("long").alias("position"),
        col(record).alias("record"),
    ).withColumn("unplaced", isnull("position"))
    in_order = sort_array(collect_list(struct(*_SORT_COLUMNS)))
    parts = (
        _split_conversations(rows, layouts, part_records)
        .groupBy("key", "part", "n_parts")
        .agg(
            flatten(array_compact(in_order["turns"])).alias("turns"),
            sort_array(collect_set("layout")).alias("layouts"),
            count_if(isnull("layout")).alias("n_unrecognised"),
        )
    )
    return expand_struct(parts, template.render(col("turns"))).select(
        col("key.value").alias(key),
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "formatted",
        "loss_spans",
        "layouts",
        "n_unrecognised",
        "n_parts",
    )


def _split_conversations(
    rows: DataFrame, layouts: Sequence[Layout], part_records: int
) -> DataFrame:
    """Each record's turns, and which `part` of how many it belongs to.

    A count of the keys alone finds the long conversations, and only their records are numbered.
    """

    def read(some: DataFrame) -> DataFrame:
        return detect_layouts(some, layouts).select(
            "key", *_SORT_COLUMNS, "layout", "n_parts"
        )

    def whole(some: DataFrame) -> DataFrame:
        one = lit(1).cast("long")
        first = lit(0).cast("long")
        return read(some.withColumn("n_parts", one)).withColumn("part", first)

    sizes = rows.groupBy("key").agg(ceil(count("*") / part_records).alias("n_parts"))
    long = materialize(sizes.filter("n_parts > 1"))
    if long.isEmpty():
        return whole(rows)
    sized = lookup_join(rows, long, "key", "left")
    turns = materialize(read(sized.filter("n_parts > 1")))
    order = SlicedOrder.of(
        turns.withColumn("turns", _first_turn_prefix(col("turns"))),
        ["key"],
        _SORT_COLUMNS,
    )
    numbered = order.running(turns, part=RunningAggregate.rank())
    split = numbered.withColumn("part", expr(f"part DIV {int(part_records)}"))
    return whole(sized.filter("n_parts IS NULL")).unionByName(split)


def _first_turn_prefix(turns: Column) -> Column:
    """The start of the first turn, which sorts much as the turns do but is of bounded size."""

    def start(turn: Column) -> Column:
        return struct(
            *[turn[name].substr(1, 32).alias(name) for name in ("role", "text")]
        )

    return transform(F.slice(turns, 1, 1), start)
