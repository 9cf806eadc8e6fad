"""Text cleansing and numeric validation of delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"
# Characters deleted from a numeric field: commas and ASCII white space.
STRIP_CHARS = "," + ASCII_SPACE
# A finite decimal numeral: optional sign, digits with at most one point,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_tabs(c: Column) -> Column:
    """Split on tab, keeping empty trailing fields."""
    return F.split(c, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line, null when absent."""
    return F.get(fields, position - 1)


def clean_numeric(c: Column) -> Column:
    """Delete every comma and ASCII white-space character."""
    return F.translate(c, STRIP_CHARS, "")


def trim_space(c: Column) -> Column:
    """Remove surrounding ASCII white space."""
    return F.trim(c, F.lit(ASCII_SPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty or only ASCII white space."""
    return trim_space(c) == ""


def finite(x: Column) -> Column:
    """The double when it is finite, else null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def decimal_value(cleaned: Column, known: Column | None = None) -> Column:
    """The double of a cleaned text that is a decimal numeral, else null (may be infinite).

    Where ``known`` is true the text is one and isn't matched again.
    """
    valid = cleaned.rlike(DECIMAL_PATTERN)
    return F.when(valid if known is None else known | valid, cleaned.try_cast("double"))


def valid_decimal_text(cleaned: Column) -> Column:
    """The cleaned text when it is a finite decimal numeral, else null."""
    return F.when(finite(decimal_value(cleaned)).isNotNull(), cleaned)


def valid_integer_text(cleaned: Column, dtype: str = "int") -> Column:
    """The cleaned text when it is a sign and digits within ``dtype``'s range."""
    return F.when(
        cleaned.rlike(INTEGER_PATTERN) & cleaned.try_cast(dtype).isNotNull(), cleaned
    )


def validate_numeric_text(cleaned: Column, dtype: str = "double") -> Column:
    """Keep the cleaned text when it is a valid number of ``dtype``, else null."""
    if dtype in ("double", "float"):
        text = valid_decimal_text(cleaned)
        if dtype == "float":
            as_float = cleaned.try_cast("float")
            return F.when(
                ~F.isnan(as_float) & (F.abs(as_float) != F.lit(float("inf"))), text
            )
        return text
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return valid_integer_text(cleaned, dtype)
    raise ValueError(f"unsupported numeric type {dtype!r}")


def parse_measure(raw: Column) -> Column:
    """A raw measure field as a double: cleaned, validated, never non-finite."""
    return finite(decimal_value(clean_numeric(raw)))
