"""Parse and format string fields. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from string import Formatter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import finite

_UNSIGNED_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)"


def parse_decimal(text: ColumnRef, prefix: str = "") -> Column:
    """Parse a decimal number with an optional ``prefix``, as in ``s-1.5``. Exponents and units give null."""
    prefix_pattern = rf"(?:\Q{prefix}\E)?" if prefix else ""
    digits = F.regexp_extract(
        column(text), rf"\A{prefix_pattern}([+-]?{_UNSIGNED_DECIMAL_PATTERN})\z", 1
    )
    return finite(digits.try_cast("double"))


def height_in_inches(text: ColumnRef) -> Column:
    """Parse a feet-and-inches height, such as ``6-1``, into inches."""
    text = column(text)
    feet, inches = (
        F.substring_index(text, "-", count).try_cast("double") for count in (1, -1)
    )
    return F.when(
        text.rlike(rf"\A{_UNSIGNED_DECIMAL_PATTERN}-{_UNSIGNED_DECIMAL_PATTERN}\z"),
        12 * feet + inches,
    )


def leading(text: ColumnRef, length: int = 1) -> Column:
    """Return the first ``length`` characters, such as the grade ``C`` of ``C3``; null for an empty string."""
    return F.nullif(F.substring(column(text), 1, length), F.lit(""))


def part(
    text: ColumnRef, separator: str, position: int, data_type: str = "string"
) -> Column:
    """Extract a field from a delimited value such as ``012_3``.

    ``position`` is 1-based; negative positions count from the end.
    """
    field = F.split_part(column(text), F.lit(separator), F.lit(position))
    return F.nullif(field, F.lit("")).try_cast(data_type)


def file_name(path: ColumnRef) -> Column:
    """Return the last component of a path."""
    return F.substring_index(column(path), "/", -1)


def file_stem(path: ColumnRef) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def composite_id(*parts: ColumnRef, separator: str = "_") -> Column:
    """Concatenate key columns into a single string id."""
    return F.concat_ws(separator, *(value.cast("string") for value in columns(parts)))


def zero_pad(number: ColumnRef, width: int) -> Column:
    """Left-pad an integer with zeros to ``width``; longer numbers are not truncated."""
    number = column(number)
    return F.when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def format_decimal(number: ColumnRef, decimals: int, prefix: str = "") -> Column:
    """Format a number with ``prefix`` and exactly ``decimals`` places; the inverse of :func:`parse_decimal`.

    The double's exact value is rounded half to even. Spark's built-in formatters round its shortest decimal
    representation instead, so their results differ for numbers such as 0.35.
    """

    @F.arrow_udf("string")
    def format_batch(numbers: pa.Array) -> pa.Array:
        strings = [
            None if value is None else f"{prefix}{value:.{decimals}f}"
            for value in numbers.to_pylist()
        ]
        return pa.array(strings, pa.string())

    return format_batch(finite(number))


def truncate_text(text: ColumnRef, length: int = 100) -> Column:
    """Truncate text to ``length`` characters for display, appending an ellipsis if it was longer."""
    text = column(text)
    return F.when(
        F.length(text) > length, F.concat(F.substring(text, 1, length), F.lit("..."))
    ).otherwise(text)


def fill_template(template: str) -> Column:
    """Replace the ``{column}`` placeholders in a template with each row's values."""
    segments = []
    for literal, field_name, _, _ in Formatter().parse(template):
        segments.append(F.lit(literal))
        if field_name:
            segments.append(column(field_name).cast("string"))
    return F.concat(*segments)
