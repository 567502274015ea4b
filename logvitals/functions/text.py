"""Text normalisation functions that affect ASCII only, so other scripts pass through unchanged."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
)


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mask_digits(text: Column) -> Column:
    """Replace each sequence of digits with ``#``."""
    return regexp_replace(text, "[0-9]+", "#")


def ascii_words(text: Column) -> Column:
    """Extract the distinct sequences of ASCII letters, in lowercase."""
    return array_distinct(regexp_extract_all(ascii_lower(text), lit("[a-z]+"), 0))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``0.4338`` as ``43.4%``."""
    return format_string("%.1f%%", fraction * 100)
