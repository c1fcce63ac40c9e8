"""Join helpers that broadcast only after a size check and otherwise use salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.operators.frames import aggregate, estimate_size_bytes
from wattloom.sources.scratch import materialize

# Broadcast threshold for small lookups that do not grow with the fleet. Shuffling raw rows to join one is never
# worth it, even when the session disables automatic broadcasts.
SHORT_LIST_BYTES = 4 << 20

ROWS_PER_SALT_BUCKET = 100_000

# A key outside the 10,000 most frequent accounts for under 0.01% of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000

# Salt buckets per key when row counts are unavailable. Adaptive query execution handles any remaining skew.
SALT_BUCKETS = 16

# Maximum Bloom filter size in 64-bit words (32 MB including their indices), and the most keys it is effective for.
_MAX_BLOOM_FILTER_WORDS = 1 << 21
MAX_BLOOM_FILTER_KEYS = 16 * _MAX_BLOOM_FILTER_WORDS


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame, min_threshold_bytes: int = -1) -> bool:
    """Check whether the size estimated from files and plan fits the session threshold or ``min_threshold_bytes``."""
    return estimate_size_bytes(df) <= max(
        get_broadcast_threshold(df.sparkSession), min_threshold_bytes
    )


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Drop most fact rows whose key is not among the lookup's ``n_keys`` keys, without shuffling the facts."""
    word_expr = f"pmod(xxhash64({sql.quote(key)}), {min(n_keys // 4 + 1, _MAX_BLOOM_FILTER_WORDS)}) AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, shiftright(hash({sql.quote(key)}), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    bloom_df = aggregate(
        lookup.selectExpr(word_expr, f"{mask_expr} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    probed_df = facts.selectExpr("*", word_expr).join(F.broadcast(bloom_df), "_word")
    return probed_df.where(f"({mask_expr}) & ~_bits = 0").drop("_word", "_bits")


def filter_by_lookup_keys(
    facts: DataFrame, lookup: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Keep exactly the fact rows whose key is among the lookup's ``n_keys`` keys. Both inputs must be deterministic.

    A first pass over the key column finds the Bloom filter's false positives: about 1% of the keys missing from the
    lookup. The facts are shuffled only if there are too many false positives to broadcast.
    """
    candidates_df = apply_bloom_filter(
        facts.where(f"{sql.quote(key)} IS NOT NULL"), lookup, key, n_keys
    )
    false_positives_df = materialize(
        candidates_df.selectExpr(sql.quote(key))
        .distinct()
        .join(lookup, key, "left_anti"),
        "strays",
    )
    return lookup_join(
        candidates_df, false_positives_df, [key], "left_anti", SHORT_LIST_BYTES
    )


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two aggregates that grow with the data. Neither is broadcast, regardless of estimated size."""
    return left.join(right.hint("merge"), list(keys), how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    min_threshold_bytes: int = -1,
    **salt_options,
) -> DataFrame:
    """Join facts to a lookup, broadcasting it if :func:`can_broadcast` allows and using :func:`salted_join` if not."""
    if can_broadcast(lookup, min_threshold_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, **salt_options)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counted_in: str | None = None,
    rows_per_split: int = ROWS_PER_SALT_BUCKET,
    spread_by: str | None = None,
) -> DataFrame:
    """Shuffle join with salting to spread skewed keys, including null, across tasks. The facts are read once.

    Each key's fact rows are distributed over salt buckets, and its lookup row is replicated to each bucket. The salt
    derives from the input partition ID, so exact duplicates are spread too and task retries assign the same salts. If
    ``counted_in`` names a lookup column with each key's fact row count, only skewed keys are salted. If an earlier
    shuffle concentrated the facts in a few partitions, set ``spread_by`` to also hash that column into the salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if counted_in is None:
        facts, lookup = (
            df.selectExpr("*", f"{SALT_BUCKETS} AS _splits") for df in (facts, lookup)
        )
    else:
        skewed_keys_df = _find_skewed_keys(
            lookup.withColumnRenamed(counted_in, "_rows"), keys, rows_per_split
        )
        facts, lookup = (
            _with_salt_bucket_counts(df, skewed_keys_df, keys) for df in (facts, lookup)
        )
    salt_expr = (
        "spark_partition_id()"
        if spread_by is None
        else f"xxhash64(spark_partition_id(), {sql.quote(spread_by)})"
    )
    salted_df = facts.selectExpr(
        "* EXCEPT (_splits)", f"int(pmod({salt_expr}, _splits)) AS _salt"
    )
    replicated_df = lookup.selectExpr(
        "* EXCEPT (_splits)", "explode(sequence(0, _splits - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(
    counts_df: DataFrame, keys: Sequence[str], rows_per_split: int
) -> DataFrame:
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys_df = counts_df.where(f"_rows > {rows_per_split}")
    top_keys_df = skewed_keys_df.orderBy(F.desc("_rows"), *map(sql.quote, keys)).limit(
        MAX_SALTED_KEYS
    )
    return top_keys_df.selectExpr(
        *[f"{sql.quote(key)} AS _key{index}" for index, key in enumerate(keys)],
        f"int(least(ceil(_rows / {rows_per_split}), {4 * n_partitions})) AS _key_splits",
    )


def _with_salt_bucket_counts(
    df: DataFrame, skewed_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_condition = " AND ".join(
        f"{sql.quote(key)} <=> _key{index}" for index, key in enumerate(keys)
    )
    joined_df = df.join(F.broadcast(skewed_keys_df), F.expr(join_condition), "left")
    return joined_df.selectExpr(
        *map(sql.quote, df.columns), "coalesce(_key_splits, 1) AS _splits"
    )
