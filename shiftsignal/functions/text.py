"""SQL expressions for strings."""

import re
from collections.abc import Iterable
from string import Formatter


def literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, also preventing ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the given strings."""
    values_sql = ", ".join(map(literal, allowed_values))
    return f"{value} IN ({values_sql})" if values_sql else "false"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only spaces."""
    return f"(coalesce(trim({text}), '') = '')"


def is_remote(reader_id: str) -> str:
    """Check whether a badge reader id contains "remote", ignoring case; false if the id is null."""
    return f"coalesce({reader_id} RLIKE '(?i)remote', false)"


def format_decimal(number: str, decimals: int) -> str:
    """Format ``number`` to ``decimals`` places, rounding its shortest representation half up."""
    return f"coalesce(string(try_cast({number} AS decimal(38, {decimals}))), string({number}))"


def format_template(template: str) -> str:
    """Interpolate columns into a template: ``{name}`` as is, ``{name:2}`` with two decimals."""
    parts = []
    for literal_text, column, decimals, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if column:
            parts.append(
                format_decimal(column, int(decimals))
                if decimals
                else f"string({column})"
            )
    return f"concat({', '.join(parts)})"
