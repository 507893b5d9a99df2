"""Column expressions that turn text fields into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
and never leave the JVM.  A value that does not parse becomes NULL; callers decide whether
that is an error, a quarantined line or a NULL field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits.  ``[0-9]`` is ASCII-only in Java regexes,
# so other scripts' digits do not match.  ``\z`` is the very end; ``$`` would also match
# before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional fraction and an optional E exponent:
# 3, -2.0, 1.5E-5, 72.56, .5, 1.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Surrounding characters that coordinate and edge fields are trimmed of.
FIELD_PAD = r"^[ \t\r]+|[ \t\r]+$"


def strip_pad(field: Column) -> Column:
    """Trim spaces, tabs and carriage returns from both ends."""
    return F.regexp_replace(field, FIELD_PAD, "")


def strip_spaces(field: Column) -> Column:
    """Trim spaces only (adjacency fields)."""
    return F.trim(field)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return F.regexp_replace(line, r"\s+", "") == F.lit("")


def parse_long(field: Column) -> Column:
    """ASCII decimal integer within 64 bits, else NULL."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Decimal or E-notation number as a double, else NULL."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def field_at(fields: Column, position: int) -> Column:
    """The 0-based field of a split line, or NULL when the line is too short."""
    return F.get(fields, position)


def adjacency_body(line: Column) -> Column:
    """An adjacency line without surrounding white space and without one trailing comma."""
    return F.regexp_replace(F.regexp_replace(line, r"^\s+|\s+$", ""), ",$", "")


def all_long(fields: Column) -> Column:
    """True when every element of a string array parses as a 64-bit integer."""
    return F.forall(fields, lambda f: parse_long(strip_spaces(f)).isNotNull())


def longs(fields: Column) -> Column:
    """Cast every element of a string array, trimmed of spaces, to bigint."""
    return F.transform(fields, lambda f: parse_long(strip_spaces(f)))
