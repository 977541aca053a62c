"""Seeded synthetic order records with the order feed's distributions, for load tests.

The feed sends one order at a time: a product chosen with equal odds from
two names, a whole quantity from 1 to 10 printed as a double, then a pause
of 0 to 1999 ms.  Here every draw is a hash of (seed, draw name, send
number), so any number of records is generated in parallel and the same seed
gives the same records.  Send times are the running sum of earlier pauses;
partitions follow the key's hash, and offsets count a partition's records in
send order.  Both running values use the chunked running totals, so no task
sees more than one chunk of sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.running import running_totals
from ordermill.sources.tables import ORDER_LOG_SCHEMA

# The feed's product names, its largest quantity and its pause bound (exclusive).
FEED_PRODUCTS = ["Eco-Socks (Pack of 3)", "The Eco-Tee"]
FEED_MAX_QUANTITY = 10
FEED_GAP_BOUND_MS = 2000


def _draw(seed: int, name: str, bound: int) -> Column:
    """A uniform whole number in [0, bound) for each send, from the seed and the draw's name."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), F.lit(bound))


# Texts that are not quantities, used to make dirty records.
BAD_VALUES = ["", "seven", "7,5", "5 pcs", "nan"]


def synthetic_order_records(
    spark: SparkSession,
    sends: int,
    *,
    seed: int = 42,
    topic: str = "synthetic__orders",
    partitions: int = 3,
    start_ms: int = 1_700_000_000_000,
    producer: str = "synthetic-feed-0",
    chunk_bits: int = 20,
    late_share: float = 0.0,
    max_lag_ms: int = 30_000,
    bad_share: float = 0.0,
    replay_share: float = 0.0,
) -> DataFrame:
    """``sends`` order records in the record schema, as the feed would have produced them.

    For load tests of the cleaning and lateness paths, records can be made
    dirty, each by its own seeded draw: ``late_share`` of them get a create
    time up to ``max_lag_ms`` behind their send order, ``bad_share`` carry a
    value that is not a quantity (or none), and ``replay_share`` land twice
    (equal copies, as after a consumer restart).
    """
    draws = spark.range(sends).select(
        "id",
        F.when(_draw(seed, "product", 2) == 0, F.lit(FEED_PRODUCTS[0]))
        .otherwise(F.lit(FEED_PRODUCTS[1]))
        .alias("product"),
        (_draw(seed, "quantity", FEED_MAX_QUANTITY) + 1).alias("quantity"),
        _draw(seed, "gap", FEED_GAP_BOUND_MS).cast("double").alias("gap"),
        F.lit(0).alias("_feed"),
    )
    timed = running_totals(draws, group=["_feed"], order="id", value="gap", chunk_bits=chunk_bits)
    timed = timed.select(
        "id",
        "product",
        "quantity",
        (F.lit(start_ms) + (F.col("running_sum") - F.col("gap")).cast("long")).alias("ts_ms"),
        F.pmod(F.hash(F.col("product").cast("binary")), F.lit(partitions)).alias("partition"),
        F.lit(0.0).alias("_one"),
    )
    placed = running_totals(
        timed, group=["partition"], order="id", value="_one", chunk_bits=chunk_bits
    )
    per_mille = 1000
    is_late = _draw(seed, "late", per_mille) < F.lit(int(late_share * per_mille))
    lag = F.when(is_late, _draw(seed, "lag", max_lag_ms + 1)).otherwise(F.lit(0))
    is_bad = _draw(seed, "bad", per_mille) < F.lit(int(bad_share * per_mille))
    bad_pick = _draw(seed, "bad_text", len(BAD_VALUES) + 1)
    bad_text = F.element_at(F.array(*[F.lit(v) for v in BAD_VALUES]), (bad_pick + 1).cast("int"))
    good_text = F.concat(F.col("quantity").cast("string"), F.lit(".0"))
    value = F.when(is_bad & (bad_pick == len(BAD_VALUES)), F.lit(None).cast("string")).when(
        is_bad, bad_text
    ).otherwise(good_text)
    records = placed.select(
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        (F.col("running_count") - 1).alias("offset"),
        F.timestamp_millis(F.col("ts_ms") - lag).alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.col("product").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.array(
            F.struct(F.lit("producer").alias("key"), F.lit(producer).cast("binary").alias("value"))
        ).alias("headers"),
        (_draw(seed, "replay", per_mille) < F.lit(int(replay_share * per_mille))).alias("_replay"),
    )
    landed = records.unionByName(records.where("_replay")).drop("_replay")
    return landed.select([F.col(f.name).cast(f.dataType) for f in ORDER_LOG_SCHEMA.fields])
