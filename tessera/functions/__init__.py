"""Column-level building blocks: parsing, formatting and numeric helpers."""
from tessera.functions.numeric import UNREACHED, checked_add, narrow_float32, positive_zero
from tessera.functions.parsing import (
    adjacency_body,
    all_long,
    is_blank,
    longs,
    parse_long,
    parse_number,
    strip_pad,
)

__all__ = [
    "UNREACHED",
    "adjacency_body",
    "all_long",
    "checked_add",
    "is_blank",
    "longs",
    "narrow_float32",
    "parse_long",
    "parse_number",
    "positive_zero",
    "strip_pad",
]
