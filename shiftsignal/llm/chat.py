"""Format conversations as training text with a loss mask, and parse that text back into turns.

Only built-in DataFrame functions are used. Each conversation is one training example, stored as one
row and processed in time linear in its length.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.text import literal
from shiftsignal.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns

_BACKSLASH = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``start``, role, ``separator``, text, ``end``.

    If a role or text contains one of these markers, or a ``reserved`` string that a tokenizer might
    treat as a control token, that string is escaped with a backslash after its first character.
    Existing backslashes are doubled so that escaping is reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or _BACKSLASH in control for control in self._controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        markers = self._controls[:3]
        if any(a[0] in b[1:] for a in markers for b in markers):
            raise ValueError(
                "No marker may hold the first character of a marker further on."
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escaped(self, expr: str) -> str:
        """Return a SQL expression that escapes all control strings in ``expr``."""
        control_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self._controls
        )
        pattern = "|".join([re.escape(_BACKSLASH), *control_patterns])
        return f"regexp_replace({expr}, {literal(pattern)}, {literal('$0' + 2 * _BACKSLASH)})"

    def unescaped(self, expr: str) -> str:
        """Return a SQL expression that reverses ``escaped``."""
        return (
            f"regexp_replace({expr}, {literal('(?s)' + 2 * _BACKSLASH + '(.)')}, '$1')"
        )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Group rows of ``turn``, ``role`` and ``text`` into an ordered ``turns`` array per ``conv_id``.

    A null role or text becomes an empty string. Null turn numbers sort last, ties are broken by
    role and text, and duplicates are kept. Rows with a null id form a single conversation.
    """
    turn_struct = "struct(turn IS NULL AS last, turn, nvl(role, '') AS role, nvl(text, '') AS text)"
    sorted_turns = f"sort_array(collect_list({turn_struct}))"
    turns_expr = (
        f"transform({sorted_turns}, r -> struct(r.role AS role, r.text AS text))"
    )
    return aggregate(turns_df, ["conv_id"], turns=turns_expr)


def format_records(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout``, ``text`` and ``segments`` for each record.

    ``segments`` splits the text into spans with a ``loss`` flag each, giving a loss mask that is
    independent of the tokenizer. The mask covers exactly the texts of the trained role. ``text`` is
    null for records that ``normalize_turns`` cannot convert.
    """
    start, separator, end = map(
        literal, (template.start, template.separator, template.end)
    )
    loss_by_segment = {
        f"{start} || {template.escaped('turn.role')} || {separator}": "false",
        template.escaped("turn.text"): f"turn.role = {literal(template.trained_role)}",
        end: "false",
    }
    segments = ", ".join(
        f"struct({text} AS text, {loss} AS loss)"
        for text, loss in loss_by_segment.items()
    )
    segmented_df = project(
        normalize_turns(records_df, layouts),
        *("conv_id", "fingerprint", "layout"),
        segments=f"flatten(transform(turns, turn -> array({segments})))",
    )
    return with_columns(segmented_df, text="array_join(segments.text, '')")


def parse_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add or replace ``turns``, parsed from ``text``, and ``loss_text``, from the loss segments."""
    separator = literal(template.separator)
    end = literal(template.end)
    raw_turns = (
        f"filter(split(text, {literal(re.escape(template.start))}), turn -> turn != '')"
    )
    role = template.unescaped(f"split_part(turn, {separator}, 1)")
    text = template.unescaped(f"split_part(split_part(turn, {separator}, 2), {end}, 1)")
    return with_columns(
        formatted_df,
        turns=f"transform({raw_turns}, turn -> struct({role} AS role, {text} AS text))",
        loss_text=template.unescaped(
            "array_join(filter(segments, piece -> piece.loss).text, '')"
        ),
    )
