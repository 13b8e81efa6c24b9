"""Whitespace checks and normalisation for manually entered keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, translate

# Unlike \s, the Unicode property includes non-breaking spaces.
_WHITE_SPACE = r"\p{IsWhite_Space}"


def whitespace_checks(column: str) -> dict[str, Column]:
    """Return conditions that detect leading, trailing and double spaces, keyed by check name."""
    key = col(column)
    return {
        "leading_space": key.startswith(" "),
        "trailing_space": key.endswith(" "),
        "double_space": key.rlike(_WHITE_SPACE + "{2}"),
    }


def is_badly_spaced(column: str) -> Column:
    """Return whether a key fails any of the :func:`whitespace_checks`, or null for a null key."""
    leading, trailing, double = whitespace_checks(column).values()
    return leading | trailing | double


def fold(column: str) -> Column:
    """Remove all whitespace and lowercase ASCII letters, leaving other characters unchanged."""
    stripped = regexp_replace(column, _WHITE_SPACE, "")
    return translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
