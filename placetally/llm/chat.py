"""Convert prompt, instruction and message records into formatted conversations, entirely inside the JVM.

A record's nested field paths are hashed into a schema fingerprint, which selects a declared layout. The layout maps
the fields to canonical turns, and a chat template renders the turns with a loss mask.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    flatten,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    sha2,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructType

from placetally.functions import let
from placetally.llm.tasks import unique_column_name, with_struct_fields

ASSISTANT = "assistant"


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a single turn, or for one turn per element of the array at path ``each``.

    ``text`` lists dotted paths whose non-empty values are joined by a blank line. The role is either fixed or read
    from ``role_from``, then mapped through ``aliases``. An ``optional`` turn is dropped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_from: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    each: str | None = None
    optional: bool = False

    @property
    def paths(self) -> set[str]:
        return {
            f"{self.each}[].{path}" if self.each else path
            for path in (*self.text, self.role_from)
            if path
        }

    def read(self, record: Column) -> Column:
        sources = (
            try_variant_get(record, f"$.{self.each}", "array<variant>")
            if self.each
            else array(record)
        )
        turns = transform(sources, lambda source: self._turn(source))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns

    def _turn(self, source: Column) -> Column:
        def get_field(path: str) -> Column:
            return coalesce(try_variant_get(source, f"$.{path}", "string"), lit(""))

        role = get_field(self.role_from) if self.role_from else lit(self.role)
        if self.aliases:
            role = coalesce(_map_lookup(self.aliases, role), role)
        text = array_join(array_remove(array(*map(get_field, self.text)), ""), "\n\n")
        return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class RecordLayout:
    """An input record format, defined by its ordered turn specs and optional field paths."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return set(self.optional).union(*(spec.paths for spec in self.turns))

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for omitted_paths in combinations(self.optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted(self.paths - set(omitted_paths))).encode()
                ).hexdigest()


_SYSTEM_TURN = TurnSpec(("system",), "system", optional=True)
# Field and role names used by common dataset formats.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}
LAYOUTS = (
    RecordLayout("turn", (TurnSpec(("text",), role_from="role"),)),
    RecordLayout(
        "completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), ASSISTANT),
        ),
        ("system",),
    ),
    RecordLayout(
        "response",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), ASSISTANT),
        ),
        ("system",),
    ),
    RecordLayout(
        "question",
        (
            _SYSTEM_TURN,
            TurnSpec(("question",), "user"),
            TurnSpec(("answer",), ASSISTANT),
        ),
        ("system",),
    ),
    RecordLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), ASSISTANT),
        ),
        ("system", "input", "text"),
    ),
    RecordLayout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_from="role", each="messages")),
        ("system", "prompt"),
    ),
    RecordLayout(
        "dialogue",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("value",),
                role_from="from",
                aliases=_ROLE_ALIASES,
                each="conversations",
            ),
        ),
        ("system",),
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped with a backslash after their first
    character. Occurrences that already have backslashes in that position get one more, so escaping is reversible.
    All other text is unchanged.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and a first that only ever leads"
            )
        if any(
            left.startswith(right) or right.startswith(left)
            for left, right in combinations(self._controls[:3], 2)
        ):
            raise ValueError("no marker may begin with another")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _first_characters(self, quantifier: str) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\{quantifier}{re.escape(c[1:])})"
            for c in self._controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters("*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._first_characters('++')})\\", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of ``formatted`` text and ``loss_spans``, the UTF-8 byte range of each assistant text."""

        def prepare_turn(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(part, lit(""))) for part in (turn.role, turn.text)
            )
            header = concat(lit(self.turn_start), role, lit(self.text_start))
            return struct(
                header.alias("head"),
                text.alias("text"),
                (turn.role == ASSISTANT).alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.size + octet_length(turn.head)
            end = start + octet_length(turn.text)
            spans = when(
                turn.trained, array_append(acc.spans, _span(start, end))
            ).otherwise(acc.spans)
            return struct(
                (end + len(self.turn_end.encode())).alias("size"), spans.alias("spans")
            )

        def build_output(turns: Column) -> Column:
            rendered_turns = transform(
                turns, lambda turn: concat(turn.head, turn.text, lit(self.turn_end))
            )
            initial_acc = expr(
                "struct(0L AS size, CAST(array() AS array<struct<start long, end long>>) AS spans)"
            )
            spans = aggregate(turns, initial_acc, accumulate_spans).spans
            return struct(
                array_join(rendered_turns, "").alias("formatted"),
                spans.alias("loss_spans"),
            )

        return let(transform(coalesce(turns, array()), prepare_turn), build_output)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into unescaped turns."""

        def parse_turn(segment: Column) -> Column:
            header, text = (
                split_part(segment, lit(self.text_start), lit(part)) for part in (1, 2)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss span."""

        def extract(data: Column, span: Column) -> Column:
            return self.unescape(
                substring(data, span.start + 1, span.end - span.start).cast("string")
            )

        return let(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda span: extract(data, span)),
        )


def field_paths(record: Column, depth: int = 5) -> Column:
    """Return a variant's sorted field paths, up to ``depth`` levels deep. ``messages[].role`` has three levels."""

    def traverse(value: Column, depth: int) -> Column:
        def expand_child(key: Column, child: Column) -> Column:
            paths = (
                transform(traverse(child, depth - 1), lambda path: concat(key, path))
                if depth > 1
                else array()
            )
            return concat(array(key), paths)

        entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        children = coalesce(
            transform(
                entries,
                lambda entry: entry.withField("key", concat(lit("."), entry.key)),
            ),
            transform(
                elements,
                lambda element: struct(lit("[]").alias("key"), element.alias("value")),
            ),
            array(),
        )
        return array_distinct(
            flatten(
                transform(children, lambda child: expand_child(child.key, child.value))
            )
        )

    return sort_array(
        transform(
            traverse(record, depth), lambda path: regexp_replace(path, r"^\.", "")
        )
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (structs of ``role`` and ``text``) for each ``record``.

    A record can be a JSON string, a struct or a variant. Its fingerprint covers only paths declared by some layout,
    so ids and other extra fields are ignored. Null roles and texts become empty strings. Null, invalid JSON and
    unmatched records get a null layout and null turns; use ``field_paths`` to see which paths a new layout needs.
    """
    layout_names = {
        fingerprint: layout.name
        for layout in layouts
        for fingerprint in layout.fingerprints()
    }
    if len(layout_names) < sum(2 ** len(layout.optional) for layout in layouts):
        raise ValueError("two layouts have the same field paths")
    parsers = {StringType: try_parse_json, StructType: to_variant_object}
    parsed_col = unique_column_name(records, "parsed")
    record = parsers.get(type(records.select("record").schema[0].dataType), col)(
        "record"
    )
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    paths = field_paths(
        col(parsed_col),
        max(1 + path.count(".") + path.count("[]") for path in known_paths),
    )
    fingerprint = sha2(array_join(array_intersect(paths, lit(known_paths)), "\n"), 256)
    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(spec.read(col(parsed_col)) for spec in layout.turns)),
        )
        for layout in layouts
    )
    return (
        with_struct_fields(
            with_struct_fields(records, struct(record.alias(parsed_col))),
            struct(fingerprint.alias("fingerprint")),
        )
        .withColumn("layout", _map_lookup(layout_names, col("fingerprint")))
        .withColumn("turns", coalesce(*turn_exprs))
        .drop(parsed_col)
    )


def format_records(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` from ``turns`` without a shuffle. Null ``turns`` are treated as empty."""
    return with_struct_fields(records, template.render(col("turns")))


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int | None = None,
) -> DataFrame:
    """Format multi-row conversations, returning ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Rows are ordered by ``turn``, with nulls last and ties broken by ``turns``. Duplicate rows are kept, and all rows
    with a null id form one conversation. Each conversation becomes a single string, so set ``part_turns`` if it could
    be too large for one row: each range of that many turn numbers then becomes a separate part, built independently.
    """
    partition_keys = ["conv_id", "part"] if part_turns else ["conv_id"]
    chunked_df = records.withColumn(
        "part", expr(f"turn div {int(part_turns)}" if part_turns else "0L")
    )
    rendered_df = format_records(
        chunked_df.select("conv_id", "part", "turn", "turns").repartition(
            *partition_keys
        ),
        template,
    )
    turn_window = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_last("turn"), "turns"
    )
    size = octet_length("formatted")
    offset = (
        F.sum(size).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    shifted = transform(
        "loss_spans",
        lambda span: _span(span.start + col("offset"), span.end + col("offset")),
    )
    segments = sort_array(
        collect_list(struct("offset", "formatted", shifted.alias("spans")))
    )
    grouped_df = (
        rendered_df.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(segments.alias("pieces"))
    )
    output_exprs = (
        "array_join(pieces.formatted, '') AS formatted",
        "flatten(pieces.spans) AS loss_spans",
    )
    return grouped_df.selectExpr("conv_id", "part", *output_exprs)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return create_map(*(lit(value) for pair in mapping.items() for value in pair))[key]
