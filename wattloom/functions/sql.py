"""Spark SQL expression builders.

Expressions are strings to pass to ``selectExpr``, ``where`` or ``expr``. A table with one column per category
level needs hundreds of them, and a string reaches the JVM in one call whereas a ``Column`` tree takes dozens. Values
that come from data always go through :func:`text`, :func:`number` or :func:`date_literal`.
"""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable, Mapping, Sequence

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _.,:/|<>+&()-]*")
_SECONDS_PER_DAY = 86_400
_MAX_NESTED_TERMS = 320


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal that is unaffected by escaping and variable-substitution settings."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array(values: Iterable[str], element_type: str) -> str:
    """Build an array of expressions cast to ``element_type``, typed even when empty."""
    elements = ", ".join(f"CAST({value} AS {element_type})" for value in values)
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def text_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed even when empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def number(value: float | None) -> str:
    """Build a double literal without loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def date_literal(value: datetime.date) -> str:
    """Build a date literal."""
    return f"DATE'{value.isoformat()}'"


def timestamp_literal(value: datetime.datetime) -> str:
    """Build a timestamp literal independent of the session time zone. Naive values are treated as UTC."""
    aware = value if value.tzinfo else value.replace(tzinfo=datetime.timezone.utc)
    return f"TIMESTAMP'{aware.isoformat()}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate for an exact match with one of the choices. Null input yields null."""
    return f"{value} IN ({', '.join(map(text, choices))})"


def lookup(key: str, values: Mapping[str, str], value_type: str) -> str:
    """Build a map lookup that yields the expression for a string key, or null if the key is missing."""
    entries = ", ".join(f"{text(name)}, {value}" for name, value in values.items())
    return f"CAST(map({entries}) AS MAP<STRING, {value_type}>)[{key}]"


def is_digits(value: str) -> str:
    """Build a predicate matching strings of one to nine ASCII digits, which always fit in an int."""
    return rf"{value} RLIKE r'\A[0-9]{{1,9}}\z'"


def is_decimal(value: str) -> str:
    """Build a predicate matching plain decimals: an optional minus, ASCII digits and an optional fractional part."""
    return rf"{value} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z'"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def total(terms: Sequence[str], zero: str = "0D") -> str:
    """Sum any number of terms. Nested additions run fastest, but are slow to plan when there are very many."""
    if len(terms) > _MAX_NESTED_TERMS:
        return f"aggregate(array({', '.join(terms)}), {zero}, (_sum, _term) -> _sum + _term)"
    if len(terms) <= 1:
        return terms[0] if terms else zero
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MM')"


def calendar_features(date: str) -> list[str]:
    """Derive ``day_of_week`` (Monday 0 to Sunday 6) and ``month_of_year`` (1 to 12) from a date or date string."""
    return [
        f"weekday(to_date({date})) AS day_of_week",
        f"month(to_date({date})) AS month_of_year",
    ]


def seeded_md5(seed: int, values: Iterable[str]) -> str:
    """Build the hex MD5 of ``seed|value|value...``, a sort key that is stable across partitionings and retries."""
    parts = ", ".join(f"CAST({value} AS STRING)" for value in values)
    return f"md5(concat_ws('|', '{seed:d}', {parts}))"


def hash_bucket(hex_digest: str, num_buckets: int) -> str:
    """Derive a bucket number from the first eight hex digits of a digest."""
    return f"int(bigint(conv(substr({hex_digest}, 1, 8), 16, 10)) % {num_buckets:d})"
