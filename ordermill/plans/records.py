"""Reports on the landed order log itself: typing, hygiene and coverage.

These reports read every distinct record, whatever its key or value, and
describe what landed: typed rows with rejection reasons, the quarantine of
unusable values, repeated landings, header fields, the wire texts of
quantities, offset coverage and disorder per partition, and skew per topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.formats import java_double_text
from ordermill.functions.text import is_good_quantity, parse_quantity, reject_reason, utf8
from ordermill.operators.ordered import neighbor, offset_chunk, running_max_before
from ordermill.operators.records import RECORD_ID, decoded_records, distinct_records, good_orders
from ordermill.plans.sql import RECORDS_PRELUDE, java_double_sql
from ordermill.sources.publish import publish_to_folder, read_published
from ordermill.sources.tables import read_order_log, table_path
from ordermill.streaming.scratch import run_folder

PARTITION_ID = ["topic", "partition"]
LARGE_ORDER_THRESHOLD = 5.0


def decode_order_records(log: DataFrame) -> DataFrame:
    """Typed order rows, one per distinct record, with a rejection reason for bad values."""
    return decoded_records(log)


def quarantine_bad_orders(log: DataFrame) -> DataFrame:
    """Records whose value is null or not a quantity, with how many times each landed."""
    value = utf8("value")
    bad = log.where(~is_good_quantity(value))
    # Copies agree on every column, so grouping by all of them keeps one row
    # per record in a hash aggregate and counts its copies.
    return (
        bad.groupBy(*RECORD_ID, "timestamp", utf8("key").alias("product"), value.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            *RECORD_ID,
            "timestamp",
            "product",
            "raw_value",
            reject_reason("raw_value").alias("reason"),
            "copies",
        )
    )


def duplicate_landings(log: DataFrame) -> DataFrame:
    """Record identities that occur in more than one landed row."""
    return (
        log.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def record_headers_flat(log: DataFrame) -> DataFrame:
    """One row per header of each distinct record, with its 0-based position."""
    return distinct_records(log.where(F.size("headers") > 0), "headers").select(
        *RECORD_ID, F.posexplode("headers").alias("position", "header")
    ).select(
        *RECORD_ID,
        "position",
        F.col("header.key").alias("header_key"),
        utf8("header.value").alias("header_value"),
    )


def value_text_profile(log: DataFrame) -> DataFrame:
    """Every distinct quantity text on the wire: frequency, validity and parsed value."""
    texts = (
        distinct_records(log, utf8("value").alias("raw_value"))
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return texts.select(
        "raw_value",
        "records",
        is_good_quantity("raw_value").alias("valid"),
        parse_quantity("raw_value").alias("parsed"),
    ).withColumn("canonical", java_double_text("parsed"))


def republish_clean_orders(log: DataFrame) -> DataFrame:
    """Valid keyed orders as records to publish again: product key, canonical quantity text."""
    return good_orders(log).select(
        *RECORD_ID,
        "timestamp",
        F.col("product").alias("key"),
        java_double_text("quantity").alias("value"),
    )


def _records_with_prior_max(log: DataFrame) -> DataFrame:
    # Copies agree on every column: one hash aggregate keeps each record once
    # and counts how many rows it had.
    recs = log.groupBy(
        *RECORD_ID,
        "timestamp",
        F.col("key").isNull().alias("null_key"),
        (~is_good_quantity(utf8("value"))).alias("bad_value"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    return running_max_before(
        recs,
        part=PARTITION_ID,
        order="offset",
        value="timestamp",
        chunk=offset_chunk(),
        out="max_before",
    )


def out_of_order_records(log: DataFrame) -> DataFrame:
    """Records whose timestamp is below the greatest timestamp of a lower offset."""
    return (
        _records_with_prior_max(log)
        .where(F.col("timestamp") < F.col("max_before"))
        .select(
            *RECORD_ID,
            "timestamp",
            "max_before",
            (F.unix_millis("max_before") - F.unix_millis("timestamp")).alias("behind_ms"),
        )
    )


def partition_health(log: DataFrame) -> DataFrame:
    """Per topic partition: volume, repeats, offset coverage, time range, disorder, bad records."""
    per_partition = (
        _records_with_prior_max(log)
        .groupBy(*PARTITION_ID)
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
            F.count(F.when(F.col("timestamp") < F.col("max_before"), 1)).alias("out_of_order"),
            F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
            F.count(F.when(F.col("bad_value"), 1)).alias("bad_values"),
        )
    )
    per_topic = per_partition.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    return (
        per_partition.join(per_topic, "topic", "inner")
        .select(
            *PARTITION_ID,
            "rows",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "min_timestamp",
            "max_timestamp",
            "out_of_order",
            "null_keys",
            "bad_values",
            (F.col("records") / F.col("_topic_records")).alias("record_share"),
        )
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between a partition's least and greatest offset."""
    offsets = log.select(*RECORD_ID).dropDuplicates(RECORD_ID)
    with_next = neighbor(
        offsets,
        part=PARTITION_ID,
        order=["offset"],
        value="offset",
        chunk=offset_chunk(),
        out="next_offset",
        following=True,
    )
    return with_next.where(F.col("next_offset") > F.col("offset") + 1).select(
        *PARTITION_ID,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def null_key_orders(log: DataFrame, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    """Per topic, records without a product key: how many, how many usable, how many large."""
    value = utf8("value")
    quantity = parse_quantity(value)
    recs = distinct_records(
        log,
        F.col("key").isNull().alias("null_key"),
        is_good_quantity(value).alias("good"),
        F.coalesce((quantity > F.lit(threshold)) & ~F.isnan(quantity), F.lit(False)).alias("large"),
    )
    return (
        recs.groupBy("topic")
        .agg(
            F.count(F.when(F.col("null_key"), 1)).alias("records"),
            F.count(F.when(F.col("null_key") & F.col("good"), 1)).alias("good"),
            F.count(F.when(F.col("null_key") & F.col("good") & F.col("large"), 1)).alias("large"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select("topic", "records", "good", "large", (F.col("records") / F.col("_all")).alias("share"))
    )


def topic_skew(log: DataFrame) -> DataFrame:
    """Per topic: spread of records over partitions and the busiest product's share."""
    recs = distinct_records(log, utf8("key").alias("product"))
    per_partition = recs.groupBy(*PARTITION_ID).agg(F.count(F.lit(1)).alias("n"))
    partitions = per_partition.groupBy("topic").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("partitions"),
        F.max("n").alias("max_partition_records"),
    )
    per_product = (
        recs.where(F.col("product").isNotNull())
        .groupBy("topic", "product")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most records first, then the smallest key in UTF-8 byte order.
    top = per_product.groupBy("topic").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("product").alias("product"))).alias("best")
    )
    return partitions.join(top, "topic", "left").select(
        "topic",
        "records",
        "partitions",
        "max_partition_records",
        (F.col("max_partition_records") * F.col("partitions") / F.col("records")).alias("skew_ratio"),
        F.col("best.product").alias("top_product"),
        (-F.col("best.neg") / F.col("records")).alias("top_product_share"),
    )


# --- entry points over a folder of tables -------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, table_path(tables_dir, "order_log"))


def decode_order_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_order_records(_log(spark, tables_dir))


def quarantine_bad_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bad_orders(_log(spark, tables_dir))


def duplicate_landings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_landings(_log(spark, tables_dir))


def record_headers_flat_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_headers_flat(_log(spark, tables_dir))


def value_text_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_text_profile(_log(spark, tables_dir))


def republish_clean_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid keyed orders to a new folder and read back what it holds."""
    folder = os.path.join(run_folder(spark, "republished-orders"), "records")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    publish_to_folder(republish_clean_orders(_log(spark, tables_dir)), folder, partitions)
    return read_published(spark, folder)


def out_of_order_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_order_records(_log(spark, tables_dir))


def partition_health_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_health(_log(spark, tables_dir))


def offset_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gaps(_log(spark, tables_dir))


def null_key_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_key_orders(_log(spark, tables_dir))


def topic_skew_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_skew(_log(spark, tables_dir))


# --- The same results in DuckDB SQL ----------------------------------------------------------

DECODE_ORDER_RECORDS_SQL = RECORDS_PRELUDE + """
SELECT topic, "partition", "offset", "timestamp", timestamp_type, product, raw_value, quantity,
       CASE WHEN raw_value IS NULL THEN 'null_value' WHEN NOT good THEN 'unparseable' END AS reject_reason
FROM parsed"""

QUARANTINE_BAD_ORDERS_SQL = RECORDS_PRELUDE + """
, copies AS (SELECT topic, "partition", "offset", count(*) AS copies FROM order_log GROUP BY ALL)
SELECT p.topic, p."partition", p."offset", "timestamp", product, raw_value,
       CASE WHEN raw_value IS NULL THEN 'null_value' ELSE 'unparseable' END AS reason, copies
FROM parsed p JOIN copies c USING (topic, "partition", "offset")
WHERE NOT good"""

DUPLICATE_LANDINGS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM order_log GROUP BY ALL HAVING count(*) > 1"""

RECORD_HEADERS_FLAT_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", headers FROM order_log
             WHERE len(headers) > 0)
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS position,
       headers[i].key AS header_key, decode(headers[i].value) AS header_value
FROM rec, range(1, len(headers) + 1) AS t(i)"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_log),
mb AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM rec)
SELECT topic, "partition", "offset", "timestamp", max_before,
       epoch_ms(max_before) - epoch_ms("timestamp") AS behind_ms
FROM mb WHERE "timestamp" < max_before"""

PARTITION_HEALTH_SQL = RECORDS_PRELUDE + """
, rows_ AS (SELECT topic, "partition", count(*) AS "rows" FROM order_log GROUP BY ALL),
mb AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM parsed),
pp AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
         max("offset") AS max_offset, min("timestamp") AS min_timestamp,
         max("timestamp") AS max_timestamp,
         count(*) FILTER (WHERE "timestamp" < max_before) AS out_of_order,
         count(*) FILTER (WHERE product IS NULL) AS null_keys,
         count(*) FILTER (WHERE NOT good) AS bad_values
  FROM mb GROUP BY ALL)
SELECT topic, "partition", "rows", records, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing_offsets, min_timestamp, max_timestamp,
       out_of_order, null_keys, bad_values,
       records / sum(records) OVER (PARTITION BY topic) AS record_share
FROM pp JOIN rows_ USING (topic, "partition")"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM order_log),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1"""

NULL_KEY_ORDERS_SQL = RECORDS_PRELUDE + """
SELECT topic,
       count(*) FILTER (WHERE product IS NULL) AS records,
       count(*) FILTER (WHERE product IS NULL AND good) AS good,
       count(*) FILTER (WHERE product IS NULL AND good AND quantity > 5 AND NOT isnan(quantity)) AS large,
       count(*) FILTER (WHERE product IS NULL) / count(*) AS share
FROM parsed GROUP BY topic"""

TOPIC_SKEW_SQL = RECORDS_PRELUDE + """
, pp AS (SELECT topic, "partition", count(*) AS n FROM parsed GROUP BY ALL),
t AS (SELECT topic, sum(n) AS records, count(*) AS partitions, max(n) AS max_partition_records
      FROM pp GROUP BY topic),
kp AS (SELECT topic, product, count(*) AS n FROM parsed WHERE product IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, arg_min(product, (-n, encode(product))) AS top_product, max(n) AS top_n
        FROM kp GROUP BY topic)
SELECT topic, records, partitions, max_partition_records,
       max_partition_records * partitions / records AS skew_ratio,
       top_product, top_n / records AS top_product_share
FROM t LEFT JOIN top USING (topic)"""


VALUE_TEXT_PROFILE_SQL = RECORDS_PRELUDE + f"""
SELECT raw_value, count(*) AS records, good AS valid, quantity AS parsed,
       {java_double_sql("quantity")} AS canonical
FROM parsed GROUP BY raw_value, good, quantity"""

REPUBLISH_CLEAN_ORDERS_SQL = RECORDS_PRELUDE + f"""
SELECT topic, "partition", "offset", "timestamp", product AS key, {java_double_sql("quantity")} AS value
FROM parsed WHERE product IS NOT NULL AND good"""


def key_partition_spread(log: DataFrame) -> DataFrame:
    """Per topic and product key: how many partitions its records land in, and the busiest one's share.

    Keyed producers send equal keys to one partition, so ``partitions`` above
    1 points at a producer with another partitioner, or a repartitioned
    topic.  Counts are of distinct records; null keys are left out.
    """
    per_partition = (
        distinct_records(log.where(F.col("key").isNotNull()), utf8("key").alias("product"))
        .groupBy("topic", "product", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_partition.groupBy("topic", "product").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("records"),
        (F.max("n") / F.sum("n")).alias("top_partition_share"),
    )


def key_partition_spread_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_partition_spread(_log(spark, tables_dir))


KEY_PARTITION_SPREAD_SQL = RECORDS_PRELUDE + """
, pp AS (SELECT topic, product, "partition", count(*) AS n FROM parsed
         WHERE product IS NOT NULL GROUP BY ALL)
SELECT topic, product, count(*) AS partitions, sum(n) AS records, max(n) / sum(n) AS top_partition_share
FROM pp GROUP BY topic, product"""
