"""Join and partitioning helpers for skewed keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from holdfast.session import parallelism
from holdfast.sources.storage import materialize

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 32 << 20
SHARD = "_shard"
_ROWS_PER_SALT = 256
# A shard is skewed if its row count exceeds this multiple of the mean shard size.
_CROWDED = 1.25
_OF_ANY_SIZE = re.compile("string|binary|array|map|variant")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and a materialized DataFrame is within the row and byte limits."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    if df.select().offset(MAX_BROADCAST_ROWS).take(1):
        return False
    if not _OF_ANY_SIZE.search(df.schema.simpleString()):
        return True
    row_sizes = df.select(octet_length(to_json(struct("*")))).collect()
    return sum(row[0] for row in row_sizes) <= MAX_BROADCAST_BYTES


def build_broadcast_lookup(
    df: DataFrame, key: str, code_expr: Column
) -> DataFrame | None:
    """Materialize a ``key`` to ``_code`` lookup table. Return None if it cannot be broadcast or codes collide."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return None
    lookup = materialize(df.select(key).distinct().withColumn("_code", code_expr))
    return (
        lookup
        if is_broadcastable(lookup)
        and lookup.groupBy("_code").count().where("count > 1").isEmpty()
        else None
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    size: str,
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table without sending all rows of a hot key to one task.

    ``size`` names the lookup column with each key's row count in ``df``. A small lookup is broadcast.
    Otherwise, rows with hot keys are salted by a hash of ``salt_by`` and the matching lookup rows are
    replicated for each salt. Only the capped list of hot keys is broadcast; any key excluded by the cap
    accounts for under 1/10,000 of the rows. ``how`` must be ``inner`` or a left join type.
    """
    join_keys = list(join_keys)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    hot_key_salts = least(
        ceil(col(size) / _ROWS_PER_SALT), lit(parallelism(df.sparkSession))
    )
    large_keys = (
        lookup.where(col(size) > _ROWS_PER_SALT)
        .groupBy(*join_keys)
        .agg(F.max(size).alias(size))
    )
    hot_keys = (
        large_keys.orderBy(desc(size), *join_keys)
        .limit(MAX_BROADCAST_ROWS)
        .select(*join_keys, hot_key_salts.alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(hot_keys), join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted = add_salt(df, pmod(xxhash64(*salt_by), n_salts))
    replicated = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(
        replicated.hint("shuffle_hash"), [*join_keys, "_salt"], how
    ).drop("_salt")


def cross_join_sharded(
    large_df: DataFrame,
    key: Column | str,
    small_df: DataFrame,
    keep_shard: bool = False,
) -> DataFrame:
    """Cross join two DataFrames, for results that need a row for every run and example.

    ``large_df`` is partitioned by ``key`` into one shard per task, and ``small_df`` is replicated to each shard. Nothing
    is broadcast, so either side can be any size. ``keep_shard`` retains the shard column, as in :func:`in_shards`.
    """
    shards = parallelism(large_df.sparkSession)
    replicated = small_df.withColumn(SHARD, explode(sequence(lit(0), lit(shards - 1))))
    joined = in_shards(large_df, key).join(
        replicated.repartitionById(shards, SHARD).hint("shuffle_hash"), SHARD
    )
    return joined if keep_shard else joined.drop(SHARD)


def in_shards(df: DataFrame, key: Column | str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into one shard per task, adding the shard id as column :data:`SHARD`.

    Aggregations, windows and joins on sharded DataFrames need no further shuffle if their keys include that column.
    Equal keys are co-located only if they have the same data type.
    """
    shards = parallelism(df.sparkSession)
    return df.withColumn(SHARD, _shard_id(key, shards)).repartitionById(shards, SHARD)


def in_skewed_shard(df: DataFrame, key: Column | str) -> Column:
    """Return whether :func:`in_shards` would assign a row to a skewed shard. Eagerly counts the rows per shard."""
    shards = parallelism(df.sparkSession)
    shard_sizes = dict(df.groupBy(_shard_id(key, shards)).count().collect())
    skew_threshold = _CROWDED * sum(shard_sizes.values()) / shards
    return _shard_id(key, shards).isin(
        [shard for shard, size in shard_sizes.items() if size > skew_threshold]
    )


def _shard_id(key: Column | str, shards: int) -> Column:
    return pmod(xxhash64(key), lit(shards)).cast("int")
