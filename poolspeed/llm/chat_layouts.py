"""Normalize chat and instruction records from various JSON layouts to canonical turns.

A record's *fingerprint* is a hash of the nested field paths that it uses. The fingerprint selects a
:class:`Layout`, which maps that kind of record's fields to turns. Only native column expressions
are used, so there is no shuffle and no Python on the executors.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the structural tokens of a Spark type string: field names and brackets.
_SCHEMA_TOKEN_PATTERN = r"(?:`(?:[^`]|``)*+`|\w+): |OBJECT<|ARRAY<|>"


@dataclass(frozen=True)
class Turn:
    """One turn with a fixed role, built by joining the text fields at ``paths`` with a blank line.

    An ``optional`` turn is omitted when its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        """Extract the turn from a parsed record, as an array of at most one element."""
        texts = (
            F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths
        )
        turn_array = F.array(
            _make_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *texts))
        )
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """An array at ``path`` of objects with a ``role`` and a ``text`` field.

    ``renamed`` maps the layout's role names to canonical ones; unmapped names are unchanged.
    """

    path: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths that this part reads."""
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _extract_text(message, self.role)
            for name, canonical in self.renamed.items():
                role = F.when(raw_role == name, canonical).otherwise(role)
            return _make_turn_struct(role, _extract_text(message, self.text))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A record format: the ``parts`` that produce its turns, and its ``optional`` field paths."""

    name: str
    parts: tuple[Turn | Messages, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> set[str]:
        """The field paths that this layout reads."""
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        """Yield this layout's fingerprint for every combination of optional paths."""
        for n_omitted in range(len(self.optional) + 1):
            for omitted in combinations(self.optional, n_omitted):
                yield hashlib.md5(
                    " ".join(sorted(self.paths - {*omitted})).encode()
                ).hexdigest()


_SYSTEM_TURN = Turn("system", ("system",), optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, Messages("messages", "role", "content"))),
    Layout(
        "speakers",
        (_SYSTEM_TURN, Messages("conversations", "from", "value", _SPEAKER_ROLES)),
    ),
    Layout(
        "logged_call",
        (
            Messages("request.messages", "role", "content"),
            Turn("assistant", ("response.text",)),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", ("instruction", "input")),
            Turn("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    ),
    Layout(
        "question",
        (
            _SYSTEM_TURN,
            Turn("user", ("context", "question")),
            Turn("assistant", ("answer",)),
        ),
        optional=("system", "context"),
    ),
)


def add_canonical_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout`` and ``turns`` (``role``, ``text``) to JSON records.

    The fingerprint covers only paths that some layout reads, so field order and extra fields such
    as ids do not matter. A field that is present but null still counts, and is read as empty.

    A record that is null, is invalid JSON, or matches no layout or several keeps its row with a
    null ``layout`` and ``turns``; group those by fingerprint to find missing mappings. Rows are
    converted independently, and duplicates are kept. Other columns pass through unless an output
    column overwrites them.
    """
    layout_by_fingerprint = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"{layout_by_fingerprint[fingerprint]} and {layout.name} use the same fields"
                )
    known_paths = F.lit(sorted({path for layout in layouts for path in layout.paths}))
    layout_map = F.create_map(
        *(F.lit(item) for pair in layout_by_fingerprint.items() for item in pair)
    )

    # Stage the parsed record in the output column to avoid colliding with an input column name.
    parsed = F.col("turns")
    used_paths = F.array_intersect(known_paths, field_paths(parsed))
    turns_by_layout = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(parsed) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.withColumn("turns", F.try_parse_json(record_col))
        .withColumn("schema_fingerprint", F.md5(F.array_join(used_paths, " ")))
        .withColumn("layout", F.try_element_at(layout_map, F.col("schema_fingerprint")))
        .withColumn("turns", F.coalesce(*turns_by_layout))
    )


def collect_turns(df: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per conversation.

    Every row becomes a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then
    by role and text, where null is treated as empty. Rows with a null id form one conversation, and
    other columns are ignored. Each conversation becomes one training example, so it is held in full
    in a single task.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    keyed_turns = F.collect_list(
        F.struct(F.isnull("turn"), "turn", _make_turn_struct(role, text).alias("said"))
    )
    return df.groupBy(conversation_col).agg(
        F.sort_array(keyed_turns)["said"].alias("turns")
    )


def field_paths(parsed: Column) -> Column:
    """Return the path of every field in a variant at any depth, such as ``messages[].role``."""

    def make_state(prefix_stack: Column, current_path: Column, paths: Column) -> Column:
        return F.struct(
            prefix_stack.alias("open"), current_path.alias("here"), paths.alias("found")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        prefix_stack = acc["open"]
        current_path = acc["here"]
        paths = acc["found"]
        field_path = F.concat(
            F.get(prefix_stack, 0), F.left(token, F.length(token) - 2)
        )
        prefix = F.when(current_path == "", "").otherwise(
            F.concat(current_path, F.lit("."))
        )
        pushed_stack = F.array_prepend(prefix_stack, prefix)
        return (
            F.when(token == "OBJECT<", make_state(pushed_stack, current_path, paths))
            .when(
                token == "ARRAY<",
                make_state(pushed_stack, F.concat(current_path, F.lit("[]")), paths),
            )
            .when(
                token == ">",
                make_state(
                    F.slice(prefix_stack, 2, F.size(prefix_stack)), current_path, paths
                ),
            )
            .otherwise(
                make_state(prefix_stack, field_path, F.array_append(paths, field_path))
            )
        )

    tokens = F.regexp_extract_all(
        F.schema_of_variant(parsed), F.lit(_SCHEMA_TOKEN_PATTERN), 0
    )
    empty_array = F.array().cast("array<string>")
    return F.aggregate(
        tokens, make_state(empty_array, F.lit(""), empty_array), consume_token
    )["found"]


def _extract_text(parsed: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(parsed, f"$.{path}", "string"), F.lit(""))


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
