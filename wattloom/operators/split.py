"""Reproducible train/test splits and key-based fold assignment."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import aggregate

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 1

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3
_MAX_SORTED_ROWS = 20_000


def fold(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> str:
    """Build an expression for the zero-based fold ID. Rows with the same key get the same fold."""
    return sql.hash_bucket(sql.seeded_md5(seed, [sql.quote(key)]), n_folds)


def _hash_sort_key_expr(keys: Sequence[str], seed: int) -> str:
    """Build a string sort key that orders rows by the digest of their keys, breaking ties by the keys themselves."""
    return f"concat_ws(chr(0), {sql.seeded_md5(seed, keys)}, {', '.join(f'string({key})' for key in keys)})"


class HoldoutSplitter(Estimator):
    """Finds the cutoff for a test set of the first ``ceil(test_share * n)`` rows, ordered by a seeded digest.

    To avoid a global sort, rows are counted by digest prefix until the bucket containing the last test row is
    small. This takes one pass for up to about 80 million rows and one more for each further factor of 4,096.
    ``keys`` are SQL expressions. Rows with equal keys stay in the same split, so the size is exact for unique keys.
    """

    def __init__(
        self,
        keys: Sequence[str],
        test_share: float = DEFAULT_TEST_FRACTION,
        seed: int = DEFAULT_SEED,
        max_sorted_rows: int = _MAX_SORTED_ROWS,
    ):
        super().__init__()
        if not 0 < test_share < 1:
            raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
        self.keys = list(keys)
        self.test_share = test_share
        self.seed = seed
        self.max_sorted_rows = max_sorted_rows

    def _fit(self, dataset: DataFrame) -> Holdout:
        sort_keys_df = dataset.selectExpr(
            f"{_hash_sort_key_expr(self.keys, self.seed)} AS draw"
        )
        counts = self._counts_within(sort_keys_df, "")
        rank = math.ceil(Fraction(str(self.test_share)) * sum(counts.values()))
        if not rank:
            return Holdout(self.keys, self.seed, None)
        prefix, rank = self._locate(counts, rank)
        while counts[prefix] > self.max_sorted_rows and len(prefix) < _DIGEST_DIGITS:
            counts = self._counts_within(sort_keys_df, prefix)
            prefix, rank = self._locate(counts, rank)
        candidates_df = sort_keys_df.where(f"startswith(draw, '{prefix}')")
        if counts[prefix] > self.max_sorted_rows:
            return Holdout(
                self.keys, self.seed, candidates_df.selectExpr("max(draw)").first()[0]
            )
        return Holdout(
            self.keys,
            self.seed,
            candidates_df.orderBy("draw").offset(rank - 1).first().draw,
        )

    @staticmethod
    def _counts_within(sort_keys_df: DataFrame, prefix: str) -> dict[str, int]:
        length = min(len(prefix) + _DIGITS_PER_PASS, _DIGEST_DIGITS)
        prefixes_df = sort_keys_df.where(f"startswith(draw, '{prefix}')").selectExpr(
            f"substr(draw, 1, {length}) AS prefix"
        )
        return dict(aggregate(prefixes_df, ["prefix"], n_rows="count(*)").collect())

    @staticmethod
    def _locate(counts: dict[str, int], rank: int) -> tuple[str, int]:
        """Return the prefix of the row at ``rank`` and the row's rank within that prefix."""
        for prefix in sorted(counts):
            if rank <= counts[prefix]:
                return prefix, rank
            rank -= counts[prefix]
        raise RuntimeError("the rows changed while they were being split")


@dataclass
class Holdout(Fitted):
    """Adds an ``is_test`` column that depends only on each row's keys, not on input order or partitioning."""

    keys: list[str]
    seed: int
    last_test_draw: str | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_test = f"{_hash_sort_key_expr(self.keys, self.seed)} <= {sql.text(self.last_test_draw or '')}"
        return dataset.selectExpr("*", f"{is_test} AS is_test")
