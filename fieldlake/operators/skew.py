"""Joins that handle key skew on the larger side.

Adaptive query execution splits skewed joins automatically, but only when both sides read directly
from a shuffle. That excludes a side just aggregated by the join key, as in the common "aggregate
per key, then join back" pattern. Use ``salted_join`` for those joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

# A key is skewed if it has more than this fraction of all rows. At most 1 / SKEWED_KEY_FRACTION
# keys can qualify, which bounds the broadcast list of skewed keys regardless of table size.
SKEWED_KEY_FRACTION = 1e-4

# Splitting a key into salt buckets smaller than this has no benefit.
ROWS_PER_SALT = 250

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    fact_counts: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run ``facts.join(lookup, keys, how)`` with salting, for a lookup with few rows per key.

    Fact rows with a skewed key are salted by a hash of ``salt_cols``, so task retries are
    deterministic, and only lookup rows with skewed keys are replicated. Skew is detected by
    counting the facts, unless ``fact_counts`` names a lookup column that holds those counts.
    """
    count_source, count_expr = (
        (lookup, F.max(fact_counts)) if fact_counts else (facts, count("*"))
    )
    key_counts = count_source.groupBy(*keys).agg(count_expr.alias("_facts"))
    total_rows = key_counts.agg(F.sum("_facts")).scalar()
    skewed_keys = find_skewed_keys(
        key_counts, keys, "_facts", total_rows, rows_per_salt
    )
    return salted_join_with_skewed_keys(
        skewed_keys, facts, lookup, keys, salt_cols, how
    )


def find_skewed_keys(
    key_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    total_rows: Column,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return each skewed key with its salt bucket count. ``count_col`` sums to ``total_rows``."""
    bucket_size = greatest(total_rows * SKEWED_KEY_FRACTION, lit(rows_per_salt))
    return key_counts.filter(col(count_col) > bucket_size).select(
        struct(*keys).alias("_heavy_key"),
        ceil(col(count_col) / bucket_size).alias("_salts"),
    )


def salted_join_with_skewed_keys(
    skewed_keys: DataFrame,
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``salted_join``, but with the precomputed output of ``find_skewed_keys``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    skewed_keys = broadcast(skewed_keys)
    n_salts = coalesce("_salts", lit(1))
    is_skewed = struct(*keys) == col("_heavy_key")
    salted_facts = facts.join(skewed_keys, is_skewed, "left").select(
        *facts.columns, pmod(xxhash64(*salt_cols), n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(skewed_keys, is_skewed, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_small_table(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a small, manually maintained lookup table, such as the rules or the staff list.

    Its few keys are heavily skewed in the facts, so shuffling the facts by them is best avoided.
    The table is broadcast if its measured size is within ``max_bytes``; otherwise the join is salted.
    """
    size_bytes = lookup.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()[0]
    if size_bytes <= max_bytes:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how)
