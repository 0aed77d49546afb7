"""Skew-resistant joins between records and per-patient or per-code tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from wardlens.functions.codes import is_one_of
from wardlens.functions.times import time_bucket
from wardlens.records import union_all
from wardlens.runtime import materialize, get_shuffle_partitions

# Each limit corresponds to a hash table of about 100 MB. A session's explicit broadcast threshold overrides the byte limit.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20
PUSHDOWN_KEYS = 500

# Salt the most frequent keys above a minimum record count. Any other key then holds under 0.1% of a large table.
MAX_HOT_KEYS = 1_000
HOT_RECORDS = 10_000
SAMPLE_FRACTION = 0.001
SALTS_PER_TASK = 4


def _is_hot_key(records: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for hot keys, using the lookup's ``record_count`` if present or else sampling ``records``."""
    if "record_count" in lookup.columns:
        key_counts = lookup
    elif records.isStreaming:
        return F.lit(False)
    else:
        sample = records.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        key_counts = sample.groupBy(*keys).agg(
            F.expr(f"count(*) / {SAMPLE_FRACTION}D AS record_count")
        )
    typed_keys = ", ".join(
        f"try_cast({key} AS {dtype})" for key, dtype in records.select(*keys).dtypes
    )
    key_hash = f"xxhash64({typed_keys})"
    hot_keys = (
        key_counts.where(f"record_count >= {HOT_RECORDS}")
        .orderBy(F.desc("record_count"))
        .limit(MAX_HOT_KEYS)
    )
    return is_one_of(
        key_hash, [value for (value,) in hot_keys.selectExpr(key_hash).collect()]
    )


def salted_join(
    records: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``records`` to a ``lookup`` with few rows per key. Supports inner and all left join types.

    Hot keys are spread across tasks by salting on timestamp and input partition ID; the latter also separates exact
    duplicates. Only the lookup rows for hot keys are replicated. Hot key detection affects only load balancing, not
    the join result.
    """
    is_hot = _is_hot_key(records, lookup, keys)
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(records.sparkSession)
    salt_inputs = (
        "spark_partition_id(), ts"
        if "ts" in records.columns
        else "spark_partition_id()"
    )
    salted_records = records.withColumn(
        "salt",
        F.when(is_hot, F.expr(f"pmod(hash({salt_inputs}), {num_salts})")).otherwise(0),
    )
    salted_lookup = lookup.withColumn(
        "salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_records.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a hash table: an eight-byte slot plus any variable-length data."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_size_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    return (
        _estimate_size_bytes(F.unwrap_udt(value), kind.sqlType())
        if isinstance(kind, UserDefinedType)
        else slot_bytes
    )


@dataclass(frozen=True)
class Lookup:
    """A narrow lookup table with few rows per key, such as a cohort, materialized once and sized for broadcasting.

    A ``small`` lookup is broadcast explicitly to avoid shuffling the records; AQE would only switch to a broadcast
    after that shuffle. Larger lookups use :func:`salted_join`.
    """

    rows: DataFrame
    small: bool

    @classmethod
    def store(cls, rows: DataFrame) -> "Lookup":
        """Materialize ``rows`` and set ``small`` if both row count and byte size are within the broadcast limits."""
        df = materialize(rows)
        row_count, size_bytes = df.agg(
            F.count("*"), F.sum(_estimate_size_bytes(F.struct(*df.columns), df.schema))
        ).first()
        return cls(
            df,
            row_count <= BROADCAST_ROWS
            and (size_bytes or 0) <= _get_broadcast_threshold(rows.sparkSession),
        )

    def join(
        self,
        records: DataFrame,
        keys: Sequence[str] = ("patient_id",),
        how: str = "inner",
    ) -> DataFrame:
        """Join ``records`` to this lookup. Supports inner and all left join types."""
        if self.small:
            return records.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(records, self.rows, keys, how)

    def restrict(self, records: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi join ``records``, pushing down the first key's values (or range, if many) to skip Parquet row groups."""
        first_key, *other_keys = keys
        key_values = self.rows.select(first_key)
        key_rows = (key_values.distinct() if other_keys else key_values).take(
            PUSHDOWN_KEYS + 1
        )
        if len(key_rows) > PUSHDOWN_KEYS:
            min_key, max_key = key_values.agg(
                F.min(first_key), F.max(first_key)
            ).first()
            return self.join(
                records.where(F.col(first_key).between(min_key, max_key)),
                keys,
                "left_semi",
            )
        filtered = records.where(is_one_of(first_key, [value for (value,) in key_rows]))
        return self.join(filtered, keys, "left_semi") if other_keys else filtered


def range_join(
    readings: DataFrame, periods: DataFrame, start: str, end: str, block_hours: int
) -> DataFrame:
    """Join each reading to the same patient's periods that contain it, with ``start`` and ``end`` inclusive.

    The join keys are patient and time block. This spreads a long stay over as many tasks as it has blocks, and compares
    each reading only with the periods overlapping its block, regardless of how many periods the patient has.
    """
    blocks = F.sequence(time_bucket(start, block_hours), time_bucket(end, block_hours))
    bucketed_periods = periods.where(f"{start} <= {end}").withColumn(
        "block", F.explode(blocks)
    )
    bucketed_readings = readings.withColumn("block", time_bucket("ts", block_hours))
    return (
        bucketed_readings.join(bucketed_periods, ["patient_id", "block"])
        .where(f"ts >= {start} AND ts <= {end}")
        .drop("block")
    )


def as_of_join(moments: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row of ``moments`` to the latest fact for its key at or before its timestamp, with no lookback limit.

    Both inputs must be unique on ``keys`` and ``ts``. The result has ``keys``, the ``ts`` from ``moments`` and
    ``fact``, a struct of the fact's non-key columns that is null if there is no match.

    Facts may be arbitrarily dense, so they are first pruned to those that directly precede an as-of timestamp or end
    the day. This limits each key's timeline to one row per day plus two per as-of timestamp.
    """
    payload = F.struct(*(name for name in facts.columns if name not in keys))
    timeline = union_all(
        [
            facts.select(
                *keys, "ts", F.lit(False).alias("is_moment"), payload.alias("fact")
            ),
            moments.select(*keys, "ts", F.lit(True).alias("is_moment")),
        ]
    )
    daily_window = Window.partitionBy(*keys, F.expr("CAST(ts AS DATE)")).orderBy(
        "ts", "is_moment"
    )
    pruned = timeline.withColumn(
        "needed", F.lead("is_moment", 1, True).over(daily_window)
    ).where("is_moment OR needed")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("ts", "is_moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = pruned.withColumn(
        "fact", F.last("fact", ignorenulls=True).over(running_window)
    )
    return forward_filled.where("is_moment").select(*keys, "ts", "fact")
