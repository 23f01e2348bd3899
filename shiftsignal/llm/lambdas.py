"""Row-level SQL expression builders that replace window functions to avoid a shuffle."""

from collections.abc import Mapping


def let(body: str, /, **values: str) -> str:
    """Bind named values in ``body``, evaluating each once. Later values can use earlier ones."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct expression from a mapping of field names to expressions."""
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def prefix_scan(combine_template: str, values: str) -> str:
    """Build an inclusive prefix scan over an array, using a template such as ``"{} + {}"``.

    The stride doubles in every pass (Hillis and Steele, 1986), which takes O(n log n) steps.
    Appending the running totals one at a time would copy the array n times.
    """
    strides = (
        "transform(sequence(0, int(log2(size(items) + 1))), step -> shiftleft(1, step))"
    )
    next_total = f"if(place < reach, total, {combine_template.format('total', 'totals[place - reach]')})"
    scan_pass = f"(totals, reach) -> transform(totals, (total, place) -> {next_total})"
    return let(f"aggregate({strides}, items, {scan_pass})", items=values)
