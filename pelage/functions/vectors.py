"""Parsing, checking and summarizing ``array<double>`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = " \t\r"
# Matches any character that is invalid in a list of decimal numbers. Without this check, the cast to
# double would also accept "NaN", "0x1p3" and "1.5f".
_NON_DECIMAL_PATTERN = r"[^0-9eE+\-., \t\r]"


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements. Never returns null.

    Unlike higher-order functions, both calls support codegen. ``array_contains`` returns null when
    there is no match and the array contains a null, and ``array_max`` orders NaN above infinity.
    """
    is_finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(is_finite, F.lit(False))


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check that a vector consists of exactly ``dimension`` finite numbers."""
    return (F.array_size(vector) == dimension) & all_finite(vector)


def total(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(
        _nonzero(vector), F.lit(0.0), lambda acc, value: acc + value * value
    )


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(squared_norm(vector))


def distance(left: Column | str, right: Column | str) -> Column:
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def weighted_sum(vector: Column | str) -> Column:
    """Compute an order-sensitive checksum: the sum of each value times its 1-based position."""
    return total(F.transform(vector, lambda value, index: value * (index + 1)))


def checksums(vector: Column | str) -> list[Column]:
    """Return the ``norm`` and ``weighted_sum`` columns used to summarize a vector in reports."""
    return [norm(vector).alias("norm"), weighted_sum(vector).alias("weighted_sum")]


def count_nonzero(vector: Column | str) -> Column:
    return F.array_size(_nonzero(vector))


def negate(vector: Column | str) -> Column:
    """Negate each element. Subtracting from zero avoids negative zeros."""
    return F.transform(vector, lambda value: 0.0 - value)


def last_nonblank_line(text: Column | str) -> Column:
    """Return the last non-blank line, or an empty string if there is none."""
    return F.substring_index(F.rtrim(text, F.lit(_WHITESPACE_CHARS + "\n")), "\n", -1)


def parse_vector(line: Column | str) -> Column:
    """Parse comma-separated decimal numbers, with or without square brackets, into a vector.

    Malformed input produces a result that fails :func:`all_finite`. The JSON parser is tried
    first because it is much faster; the fallback cast handles formats that JSON rejects, such as ".5".
    """
    body = F.btrim(line, F.lit(_WHITESPACE_CHARS + "[]"))
    json_values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<double>")
    cast_values = F.split(body, ",").try_cast("array<double>")
    return F.when(
        ~body.rlike(_NON_DECIMAL_PATTERN), F.coalesce(json_values, cast_values)
    )


def vector_to_json(vector: Column | str) -> Column:
    """Serialize a vector as a single-line JSON array whose doubles round-trip exactly."""
    return F.to_json(vector)


def _nonzero(vector: Column | str) -> Column:
    return F.array_remove(vector, 0.0)
