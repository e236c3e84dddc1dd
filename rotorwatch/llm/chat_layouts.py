"""Normalize chat records with different layouts into canonical turns using only Spark built-ins.

Prompt, instruction and dialogue datasets use different field names, often within a single file.
A record's fingerprint is the hash of its nested field paths, restricted to paths used by at least
one layout, so it is unaffected by field order or extra metadata. The fingerprint selects the
layout, which defines the fields that hold roles and text.

In a path, `a.b` is field `b` of object `a`, and `a[].b` is field `b` of each element of array `a`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from rotorwatch.llm.arrays import bind
from rotorwatch.llm.batches import expand_struct

MAX_DEPTH = 6
PART_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Turn:
    """A rule that builds a turn by joining the non-empty values at `text` paths with blank lines.

    The role is either the constant `role` or the value at `role_path`, mapped through `aliases`.
    If `each` is set, every element of that array yields a turn, with paths relative to the element.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    skip_empty: bool = False

    def paths(self) -> set[str]:
        """Return the paths this turn reads, relative to the record root."""
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + path for path in (*self.text, self.role_path) if path}

    def read(self, record: Column) -> Column:
        """Extract the array of turns. A missing or null role or text becomes an empty string."""
        turns = transform(
            _extract_elements(record, self.each), lambda source: self._one(source)
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_empty
            else turns
        )

    def _one(self, source: Column) -> Column:
        values = concat(*[_extract_values(source, path) for path in self.text])
        parts = F.filter(values, lambda value: value != "")
        raw_role = (
            _extract_scalar(source, self.role_path) if self.role_path else lit(None)
        )
        alias_cases = [
            when(raw_role == alias, role) for alias, role in self.aliases.items()
        ]
        return struct(
            coalesce(*alias_cases, raw_role, lit(self.role)).alias("role"),
            array_join(parts, PART_SEPARATOR).alias("text"),
        )


@dataclass(frozen=True)
class Layout:
    """A record format that requires every path in `turns` except those listed in `optional`."""

    name: str
    turns: tuple[Turn, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """Return all paths this layout reads."""
        return set().union(*(turn.paths() for turn in self.turns))

    def signatures(self) -> set[str]:
        """Return every set of paths this layout accepts, serialized for hashing."""
        sizes = range(len(self.optional) + 1)
        omissions = chain.from_iterable(
            combinations(self.optional, size) for size in sizes
        )
        return {
            "\n".join(sorted(self.paths() - set(omitted))) for omitted in omissions
        } - {""}


_SYSTEM_TURN = Turn(("system",), "system", skip_empty=True)
LAYOUTS = (
    Layout("turn", (Turn(("text",), role_path="role"),)),
    Layout("message", (Turn(("content",), role_path="role"),)),
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            Turn(("content", "content[].text"), role_path="role", each="messages"),
        ),
        optional=("system", "messages[].content", "messages[].content[].text"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            Turn(
                ("value",),
                role_path="from",
                each="conversations",
                aliases={"human": "user", "gpt": "assistant", "bot": "assistant"},
            ),
        ),
        optional=("system",),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn(("instruction", "input"), "user"),
            Turn(("output",), "assistant"),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "instruction_with_context",
        (Turn(("instruction", "context"), "user"), Turn(("response",), "assistant")),
        optional=("context",),
    ),
    Layout(
        "prompt",
        (_SYSTEM_TURN, Turn(("prompt",), "user"), Turn(("completion",), "assistant")),
        optional=("system",),
    ),
    Layout(
        "question",
        (Turn(("context", "question"), "user"), Turn(("answer",), "assistant")),
        optional=("context",),
    ),
)


def detect_layouts(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record: str = "record"
) -> DataFrame:
    """Add `field_paths`, `fingerprint`, `layout` and `turns` (structs of `role` and `text`).

    The `record` column holds JSON strings or structs; null struct fields are treated as missing.
    Records that match no layout are retained with a null layout and null turns. The same applies
    to null or unparseable records, which have no field paths.
    """
    signatures = [signature for layout in layouts for signature in layout.signatures()]
    if len(set(signatures)) < len(signatures):
        raise ValueError("two layouts accept the same set of paths")
    known_paths = lit(sorted(set().union(*(layout.paths() for layout in layouts))))

    def apply_layout(parsed: Column, paths: Column, fingerprint: Column) -> Column:
        layout_cases = [
            when(
                fingerprint.isin(
                    [xxhash64(lit(sig)) for sig in sorted(layout.signatures())]
                ),
                struct(
                    lit(layout.name).alias("layout"),
                    concat(*[turn.read(parsed) for turn in layout.turns]).alias(
                        "turns"
                    ),
                ),
            )
            for layout in layouts
        ]
        return bind(
            coalesce(*layout_cases),
            lambda matched: struct(
                paths.alias("field_paths"),
                fingerprint.alias("fingerprint"),
                matched["layout"].alias("layout"),
                matched["turns"].alias("turns"),
            ),
        )

    def match_layout(parsed: Column, paths: Column) -> Column:
        fingerprint_expr = xxhash64(
            array_join(array_intersect(known_paths, paths), "\n")
        )
        return bind(
            fingerprint_expr,
            lambda fingerprint: apply_layout(parsed, paths, fingerprint),
        )

    def normalize_record(parsed: Column) -> Column:
        return bind(field_paths(parsed), lambda paths: match_layout(parsed, paths))

    is_string = isinstance(records_df.select(record).schema[0].dataType, StringType)
    record_json = col(record) if is_string else to_json(record)
    return expand_struct(
        records_df, bind(try_parse_json(record_json), normalize_record)
    )


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct leaf paths of a variant, up to `MAX_DEPTH` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields, lambda f: make_node(concat_ws(".", path, f["key"]), f["value"])
            ),
            transform(elements, lambda x: make_node(concat_ws("", path, lit("[]")), x)),
            array(make_node(path, lit(None).cast("variant"))),
        )

    leaves = aggregate(
        sequence(lit(1), lit(MAX_DEPTH)),
        array(make_node(lit(None).cast("string"), record)),
        lambda nodes, _: flatten(transform(nodes, expand_node)),
    )
    return sort_array(array_distinct(array_compact(leaves["path"])))


def _extract_elements(source: Column, path: str | None) -> Column:
    """Return the array at `path`, or a single-element array of `source` if no path is given."""
    if not path:
        return array(source)
    return coalesce(try_variant_get(source, f"$.{path}", "array<variant>"), array())


def _extract_scalar(source: Column, path: str) -> Column:
    """Return the value at `path` as a string, or null if it is an array."""
    is_array = try_variant_get(source, f"$.{path}", "array<variant>").isNotNull()
    return when(~is_array, try_variant_get(source, f"$.{path}", "string"))


def _extract_values(source: Column, path: str) -> Column:
    array_path, _, subpath = path.rpartition("[].")
    return transform(
        _extract_elements(source, array_path), lambda x: _extract_scalar(x, subpath)
    )
