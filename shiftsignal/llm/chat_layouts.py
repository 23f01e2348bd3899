"""Normalize chat records of different layouts to one schema, using only DataFrame functions.

A record is a JSON string, a variant or a struct. Its *fingerprint* is a hash of its nested field
paths, and selects one of the declared layouts. A layout specifies which fields contain the turns,
and is compiled to a SQL expression.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from shiftsignal.functions.frames import with_columns, project
from shiftsignal.functions.text import literal, is_in, quoted

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

# Spark's default JSON parser rejects strings longer than this.
_MAX_JSON_STRING_CHARS = 20_000_000


@dataclass(frozen=True)
class Value:
    """A SQL expression and data type for part of a record. Missing fields evaluate to null."""

    sql: str
    kind: DataType

    def field(self, path: str) -> "Value":
        """Return the nested value at a path such as ``data.question``."""
        if isinstance(self.kind, VariantType):
            child = f"try_variant_get({self.sql}, {literal('$.' + path)}, 'variant')"
            return Value(child, self.kind)
        name, _, subpath = path.partition(".")
        if not isinstance(self.kind, StructType) or name not in self.kind.names:
            return Value("NULL", NullType())
        child = Value(f"{self.sql}.{quoted(name)}", self.kind[name].dataType)
        return child.field(subpath) if subpath else child

    def text(self) -> str:
        """Return a SQL expression that casts the value to a string."""
        return f"try_cast({self.sql} AS string)"

    def each(self, var_name: str, convert: Callable[["Value"], str]) -> str:
        """Return a SQL expression applying ``convert`` to each element; null for a non-array."""
        if isinstance(self.kind, ArrayType):
            array_expr = self.sql
            element_type = self.kind.elementType
        else:
            variant_expr = self.sql if isinstance(self.kind, VariantType) else "NULL"
            array_expr = f"try_cast({variant_expr} AS array<variant>)"
            element_type = VariantType()
        return f"transform({array_expr}, {var_name} -> {convert(Value(var_name, element_type))})"

    def holds(self, path: str) -> str:
        """Return a SQL predicate for whether a struct has a non-null value at ``path``.

        The path ``a[].b`` requires ``a`` to be an array of structs with a field ``b``.
        """
        outer_path, _, inner_path = path.partition("[].")
        value = self.field(outer_path)
        element = Value("element", getattr(value.kind, "elementType", NullType()))
        in_schema = not inner_path or not isinstance(
            element.field(inner_path).kind, NullType
        )
        return f"{value.sql} IS NOT NULL" if in_schema else "false"


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role, read from a field such as ``prompt`` or ``data.question``.

    Any non-empty ``extra`` fields are appended, separated by blank lines.
    """

    role: str
    path: str
    extra: tuple[str, ...] = ()
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.path: not self.optional} | dict.fromkeys(self.extra, False)

    def turns(self, record: Value) -> str:
        """Return a SQL expression that extracts this turn from ``record`` as an array."""
        text, *extras = (record.field(path).text() for path in (self.path, *self.extra))
        parts = ", ".join([text, *(f"nullif({extra}, '')" for extra in extras)])
        turn = f"array(struct({literal(self.role)} AS role, concat_ws('\\n\\n', {parts}) AS text))"
        return f"if({text} IS NULL, array(), {turn})" if self.optional else turn


@dataclass(frozen=True)
class TurnList:
    """An array of turns, each with a role and a text. ``roles`` maps source roles to new names.

    If ``part_key`` is set, a text may also be an array of parts, whose values for that key are
    concatenated.
    """

    path: str
    role_key: str
    text_key: str
    part_key: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        nested_paths = (
            f"{self.path}[].{key}" for key in (self.role_key, self.text_key)
        )
        return dict.fromkeys([self.path, *nested_paths], True)

    def turns(self, record: Value) -> str:
        """Return a SQL expression that extracts the array of turns from ``record``."""
        return record.field(self.path).each("turn", self._turn)

    def _turn(self, turn: Value) -> str:
        role = turn.field(self.role_key).text()
        content = turn.field(self.text_key)
        text = content.text()
        if self.roles:
            cases = " ".join(
                f"WHEN {literal(a)} THEN {literal(b)}" for a, b in self.roles.items()
            )
            role = f"CASE {role} {cases} ELSE {role} END"
        if self.part_key:
            parts = content.each("part", lambda part: part.field(self.part_key).text())
            text = f"coalesce(array_join({parts}, ''), {text})"
        return f"struct(coalesce({role}, '') AS role, coalesce({text}, '') AS text)"


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM_TURN = Turn("system", "system", optional=True)

# Common layouts of public chat and instruction datasets, keyed by name.
LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM_TURN,
        TurnList("messages", "role", "content", part_key="text"),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations",
            "from",
            "value",
            roles={"human": "user", "gpt": "assistant"},
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", ("input",)),
        Turn("assistant", "output"),
    ],
    "instruction_with_context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", ("context",)),
        Turn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "response": [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    "question": [
        _SYSTEM_TURN,
        Turn("user", "question", ("context",)),
        Turn("assistant", "answer"),
    ],
}


def normalize_turns(records_df: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each row's ``record``.

    Fields that no layout reads, such as ids and ratings, are excluded from the fingerprint. A null
    role or text becomes an empty string. A record that is null, is invalid JSON, or has the fields
    of no layout or of several is kept with a null layout and null turns. Rows are converted
    independently.

    For struct records, only non-null fields count as present, because Spark merges the schemas of
    files with different layouts. Strings in a struct may have any length. A JSON record must fit
    the 128 MB variant limit. A very long one that fails to parse raises an error, since it may
    still be valid JSON.
    """
    known_paths = sorted(
        {path for specs in layouts.values() for spec in specs for path in spec.paths()}
    )
    is_json = isinstance(records_df.schema["record"].dataType, StringType)
    parsed_df = project(
        records_df, "conv_id", record=_parse_json("record") if is_json else "record"
    )
    record = Value("record", parsed_df.schema["record"].dataType)
    if isinstance(record.kind, VariantType):
        record_paths = _field_paths(
            "record", literal(""), max(path.count(".") for path in known_paths) + 1
        )
        # array_intersect preserves the order of its first argument.
        paths = f"array_intersect(array({', '.join(map(literal, known_paths))}), {record_paths})"
    else:
        present_paths = (
            f"if({record.holds(path)}, {literal(path)}, NULL)" for path in known_paths
        )
        paths = f"array({', '.join(present_paths)})"
    hashed_df = with_columns(
        parsed_df, fingerprint=f"left(sha2(array_join({paths}, ','), 256), 16)"
    )

    conditions = {
        name: is_in("fingerprint", _fingerprints(specs))
        for name, specs in layouts.items()
    }
    layout_cases = " ".join(
        f"WHEN {conditions[name]} THEN {literal(name)}" for name in layouts
    )
    turn_cases = " ".join(
        f"WHEN {conditions[name]} THEN concat({', '.join(spec.turns(record) for spec in specs)})"
        for name, specs in layouts.items()
    )
    return project(
        hashed_df,
        "conv_id",
        "fingerprint",
        layout=f"CASE {layout_cases} END",
        turns=f"CASE {turn_cases} END",
    )


def _parse_json(expr: str) -> str:
    json_options = f"map('maxStringLen', '{2**31 - 1}')"
    fallback = (
        f"get(from_json('[' || {expr} || ']', 'array<variant>', {json_options}), 0)"
    )
    error = (
        "raise_error('A very long JSON record cannot be parsed; pass it as a struct.')"
    )
    is_long = f"octet_length({expr}) > {_MAX_JSON_STRING_CHARS}"
    return f"coalesce(try_parse_json({expr}), if({is_long}, nvl({fallback}, {error}), NULL))"


def _field_paths(variant_expr: str, prefix: str, depth: int) -> str:
    """Return a SQL expression listing field paths up to ``depth``, e.g. ``a.b`` and ``c[].d``."""
    entry, item = f"entry{depth}", f"item{depth}"
    path = f"{prefix} || {entry}.key"
    paths = f"array({path})"
    if depth > 1:
        object_paths = _field_paths(f"{entry}.value", f"{path} || '.'", depth - 1)
        item_paths = _field_paths(item, f"{path} || '[].'", depth - 1)
        items = f"coalesce(try_cast({entry}.value AS array<variant>), array())"
        paths = f"concat({paths}, {object_paths}, flatten(transform({items}, {item} -> {item_paths})))"
    entries = f"map_entries(try_cast({variant_expr} AS map<string, variant>))"
    return f"coalesce(flatten(transform({entries}, {entry} -> {paths})), array())"


def _fingerprints(specs: Iterable[Turn | TurnList]) -> list[str]:
    """Return a layout's fingerprints, one for each combination of its optional fields."""
    paths = {
        path: required for spec in specs for path, required in spec.paths().items()
    }
    optional = [path for path, required in paths.items() if not required]
    omissions = (
        subset for n in range(len(optional) + 1) for subset in combinations(optional, n)
    )
    signatures = (",".join(sorted(paths.keys() - omitted)) for omitted in omissions)
    return [
        hashlib.sha256(signature.encode()).hexdigest()[:16] for signature in signatures
    ]
