"""The table that order reports can count from: one row per real order.

Landing repeats are copies of one record.  A producer that didn't hear of a success
sends the order again, which leaves records that are equal in topic, producer, create
time, key and value; together they are one order.  Product names get one spelling.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.keys import canonical_product_key
from ordermill.functions.text import good_quantity_value, is_good_quantity, utc_date, utf8
from ordermill.operators.records import RECORD_ID
from ordermill.plans.records import quarantine_bad_orders
from ordermill.plans.sql import RECORDS_PRELUDE
from ordermill.sources.tables import read_order_log, table_path
from ordermill.streaming.scratch import run_folder

SENT_ALIKE = ["timestamp", "topic", "key", "value", "producer"]
FACT_COLUMNS = [*RECORD_ID, "timestamp", "event_date", "product", "quantity", "producer", "trace_id", "sends"]
FACTS_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, event_date date, product string, "
    "quantity double, producer string, trace_id string, sends bigint"
)


def header_text(name: str) -> Column:
    """UTF-8 value of a record's first header whose key is exactly ``name``."""
    return utf8(F.get(F.filter("headers", lambda header: header["key"] == F.lit(name)), 0)["value"])


def order_facts(log: DataFrame) -> DataFrame:
    """One row per order with a good quantity: its first record, and how often it was sent.

    Copies of a record and repeated sends of an order agree in time, topic, key and value.
    The rows shuffle once, by these, and both are merged where they come together.
    """
    rows = log.where(is_good_quantity(utf8("value"))).select(
        *RECORD_ID, "timestamp", "timestamp_type", "key", "value",
        header_text("producer").alias("producer"), header_text("trace-id").alias("trace_id"),
    )
    place = F.struct("partition", "offset")
    own = F.when(F.col("timestamp_type") != 0, place)
    alike = Window.partitionBy(*SENT_ALIKE, "_own").orderBy("partition", "offset")
    records = rows.repartition("timestamp", "topic", "key", "value").withColumn("_own", own)
    records = records.withColumn("_previous", F.lag(place).over(alike)).where(~place.eqNullSafe(F.col("_previous")))
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    orders = records.select(
        "*", F.count(F.lit(1)).over(whole).alias("sends"), F.row_number().over(alike).alias("_place")
    ).where("_place = 1")
    return orders.select(
        *RECORD_ID, "timestamp", utc_date("timestamp").alias("event_date"),
        canonical_product_key(utf8("key")).alias("product"),
        good_quantity_value(utf8("value")).alias("quantity"), "producer", "trace_id", "sends",
    )


def write_order_facts(log: DataFrame, folder: str) -> None:
    """Write the orders to ``facts``, parted by day, and records without a good quantity to ``quarantine``."""
    order_facts(log).write.partitionBy("event_date").parquet(os.path.join(folder, "facts"))
    quarantine_bad_orders(log).write.parquet(os.path.join(folder, "quarantine"))


def read_order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FACTS_SCHEMA).parquet(os.path.join(folder, "facts")).select(*FACT_COLUMNS)


def order_facts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table from the landed log in a new folder and read it back."""
    folder = run_folder(spark, "order-facts")
    write_order_facts(read_order_log(spark, table_path(tables_dir, "order_log")), folder)
    return read_order_facts(spark, folder)


# The same result as a DuckDB statement.
ORDER_FACTS_SQL = RECORDS_PRELUDE + """
, h AS (SELECT DISTINCT topic, "partition", "offset",
               decode(list_filter(headers, lambda x: x.key = 'producer')[1].value) AS producer,
               decode(list_filter(headers, lambda x: x.key = 'trace-id')[1].value) AS trace_id FROM order_log),
g AS (SELECT p.*, producer, trace_id, r.key, r.value,
             CASE WHEN p.timestamp_type <> 0 THEN (p."partition", p."offset") END AS own
      FROM parsed p JOIN h USING (topic, "partition", "offset") JOIN rec r USING (topic, "partition", "offset") WHERE good),
o AS (SELECT *, count(*) OVER same AS sends,
             row_number() OVER (PARTITION BY topic, producer, "timestamp", key, value, own ORDER BY "partition", "offset") AS place
      FROM g WINDOW same AS (PARTITION BY topic, producer, "timestamp", key, value, own))
SELECT topic, "partition", "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       lower(regexp_replace(trim(nfc_normalize(product)), '\\s+', ' ', 'g')) AS product,
       quantity, producer, trace_id, sends
FROM o WHERE place = 1"""
