"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.operators.partitioning import is_broadcastable
from haulbook.session import get_shuffle_partitions

# Salt groups hash to arbitrary partitions, so several per partition are needed to balance the load.
GROUPS_PER_PARTITION = 4
MIN_GROUPS = 2048
SLOTS_PER_GROUP = 16


@dataclass(frozen=True)
class SkewProfile:
    """Key skew statistics. Keys are hashed into `slots`, and `ways` maps each hot slot to its salt count."""

    slots: int
    ways: dict[int, int]

    def ways_of(self, key_expr: str) -> str:
        """Return SQL for a key's salt count. Counts are powers of two, so only a few set lookups are needed."""
        slots_by_salt_count = defaultdict(list)
        for slot, num_salts in self.ways.items():
            slots_by_salt_count[num_salts].append(str(slot))
        slot = _build_slot_expr(key_expr, self.slots)
        cases = (
            f"WHEN {slot} IN ({', '.join(slots)}) THEN {num_salts}"
            for num_salts, slots in slots_by_salt_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


# Iterative algorithms join the same DataFrame repeatedly, so detect its hot keys only once.
_skew_profile_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], SkewProfile]
] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to a `lookup_df` that has at most one row per key. Null keys match null keys.

    A lookup within the session's broadcast threshold is left for Spark to broadcast, so `df` is not
    shuffled. A larger one needs a shuffle, which would send all rows of a hot key, such as the
    catch-all trip, to one task. To avoid that, one scan of the keys detects the hot ones. Their rows are
    salted in proportion to their frequency, and only their lookup rows are replicated for each salt.

    A broadcast is collected on the driver, and an iterative caller would create a new one in every
    iteration. Set `may_broadcast` to False to shuffle the lookup regardless of its size.
    """
    if not may_broadcast:
        lookup_df = lookup_df.hint("shuffle_hash")
    if (may_broadcast and is_broadcastable(lookup_df)) or not (
        skew := detect_key_skew(df, keys)
    ).ways:
        return null_safe_join(df, lookup_df, keys, how)
    return _salted_join(df, lookup_df, keys, how, skew)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def detect_key_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Detect every key that alone would fill half a shuffle partition, for any number of partitions.

    Rows are counted per hash slot, so the result has a bounded size and misses no key. Keys that collide
    with a hot slot are salted along with it, which replicates at most an eighth of a large lookup.
    """
    cached_profiles = _skew_profile_cache.setdefault(df, {})
    if tuple(keys) not in cached_profiles:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        num_groups = max(GROUPS_PER_PARTITION * num_partitions, MIN_GROUPS)
        num_slots = SLOTS_PER_GROUP * num_groups
        counts = df.groupBy(
            expr(_build_slot_expr(", ".join(keys), num_slots)).alias("slot")
        ).count()
        counts = counts.selectExpr(
            "sum(count) AS total", "collect_list(struct(slot, count)) AS slots"
        )
        is_hot = f"slot -> slot.count > greatest(total / {2 * num_partitions}, 1)"
        total_rows, hot_slots = counts.selectExpr(
            "total", f"filter(slots, {is_hot})"
        ).first()
        salt_counts = {
            slot: 2 ** math.ceil(math.log2(num_groups * count / total_rows))
            for slot, count in hot_slots
        }
        cached_profiles[tuple(keys)] = SkewProfile(num_slots, salt_counts)
    return cached_profiles[tuple(keys)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_slot_expr(key_expr: str, num_slots: int) -> str:
    return f"int(pmod(xxhash64({key_expr}), {num_slots}))"


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    skew: SkewProfile,
) -> DataFrame:
    # Both sides must hash the key as the same type, or they would disagree on which keys are hot.
    dtypes = dict(df.dtypes)
    key_expr = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in keys)
    num_salts = skew.ways_of(key_expr)

    # Salt by row id, assumed to be the first non-key bigint column, to avoid reading wide columns. The
    # partition id separates exact duplicates. Salts are deterministic, so a retried task assigns the same ones.
    row_id = next(
        (
            f"`{name}`"
            for name, dtype in dtypes.items()
            if dtype == "bigint" and name not in keys
        ),
        "0",
    )
    salt_offset = f"pmod(hash({row_id}, spark_partition_id()), {num_salts})"
    # Salts start at a hash of the key and come first in the join's sort order, so it rarely compares strings.
    base_salt = f"bigint(hash({key_expr}))"
    salted_df = df.selectExpr("*", f"{base_salt} + {salt_offset} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence({base_salt}, {base_salt} + {num_salts} - 1)) AS _salt"
    )
    return null_safe_join(salted_df, replicated_df, ["_salt", *keys], how).drop("_salt")
