"""Column expressions built only from Spark's built-in functions (JVM side, code-generated)."""

from estrato.functions.text import (
    UNICODE_WHITESPACE,
    normalize_code,
    strip_name,
    strip_unicode,
    zero_pad_key,
)
from estrato.functions.numeric import (
    is_missing,
    label_flag,
    nan_to_null,
    percent_of,
    percent_ratio,
    round2,
    safe_ratio,
)
from estrato.functions.time import iso_instant

__all__ = [
    "UNICODE_WHITESPACE",
    "normalize_code",
    "strip_name",
    "strip_unicode",
    "zero_pad_key",
    "is_missing",
    "label_flag",
    "nan_to_null",
    "percent_of",
    "percent_ratio",
    "round2",
    "safe_ratio",
    "iso_instant",
]
