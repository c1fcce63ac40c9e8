"""Reversible mapping between feature names and column names.

Feature names are derived from data (``sw_category_Web 2.0``), so they may contain any character and may differ only
in case. Each maps to a plain identifier that is unique under case-insensitive comparison and can be decoded back to
the feature name. The mapping depends only on the name, so a new category level never renames a stored column.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

_PLAIN_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")
_UNSAFE_CHAR_PATTERN = re.compile(r"[^A-Za-z0-9_]|_(?=x)|\A[^A-Za-z]")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9a-f]{1,5}|10[0-9a-f]{4})_")


def one_hot_feature_name(column: str, level: str) -> str:
    """Return the one-hot feature name for one level of a categorical column."""
    return f"{column}_{level}"


def column_name(feature: str) -> str:
    """Encode a feature name as a column name.

    Lower-case identifiers are unchanged. In other names each special character is escaped as ``_x<code point>_``,
    and a checksum is appended so that ``Video`` and ``video`` do not collide.
    """
    if _PLAIN_NAME_PATTERN.fullmatch(feature):
        return feature
    escaped = _UNSAFE_CHAR_PATTERN.sub(
        lambda match: f"_x{ord(match.group()):x}_", feature
    )
    return f"{escaped}__{zlib.crc32(feature.encode()):08x}"


def feature_name(column: str) -> str:
    """Decode a column name to its feature name. Names not produced by :func:`column_name` are returned unchanged."""
    candidate = _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: chr(int(match.group(1), 16)), column.rpartition("__")[0]
    )
    return candidate if column_name(candidate) == column else column


def find_columns(features: Iterable[str], columns: Iterable[str]) -> list[str]:
    """Return the column for each feature, in feature order. Raise ``ValueError`` if any is missing."""
    column_by_feature = {feature_name(column): column for column in columns}
    features = list(features)
    missing = [feature for feature in features if feature not in column_by_feature]
    if missing:
        raise ValueError(f"the table lacks the features {missing}")
    return [column_by_feature[feature] for feature in features]
