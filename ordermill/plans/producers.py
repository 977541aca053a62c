"""Producer-side reports over the delivery receipts.

Each send attempt leaves one receipt from the producer's callback: an
acknowledged send names the partition and offset written, a failed one
carries a stack trace.  These reports render the feed's console output,
summarise outcomes and latencies, check the feed's pacing and quantity
distribution, and reconcile receipts with what actually landed in the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.formats import exception_message, exception_name, receipt_line
from ordermill.functions.text import utf8
from ordermill.operators.ordered import neighbor
from ordermill.operators.ranks import nearest_ranks
from ordermill.operators.records import RECORD_ID, distinct_records
from ordermill.sources.tables import read_order_log, read_send_receipts, table_path

# The feed draws whole quantities 1 to 10 and prints them as these texts.
STANDARD_QUANTITY_TEXTS = ["1.0", "2.0", "3.0", "4.0", "5.0", "6.0", "7.0", "8.0", "9.0", "10.0"]
FEED_MAX_GAP_MS = 1999  # the feed pauses 0 to 1999 ms between sends
SEND_CHUNK_MS = 600_000  # a client's sends are ordered within ten-minute chunks of send time


def _acked(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("error").isNull())


def _producer_header(headers: Column | str) -> Column:
    """UTF-8 value of the first header whose key is exactly ``producer``."""
    col = F.col(headers) if isinstance(headers, str) else headers
    matches = F.filter(col, lambda h: h["key"] == F.lit("producer"))
    return utf8(F.get(matches, 0)["value"])


def delivery_receipt_lines(receipts: DataFrame) -> DataFrame:
    """The feed's console output: a receipt line per acknowledged send, the trace per failure."""
    failed = F.col("error").isNotNull()
    return receipts.select(
        "receipt_id",
        F.when(failed, F.lit("err")).otherwise(F.lit("out")).alias("channel"),
        F.when(failed, F.col("error")).otherwise(receipt_line("key", "value")).alias("line"),
    )


def send_outcome_summary(receipts: DataFrame) -> DataFrame:
    """Sends per client, topic and outcome (``acked`` or the exception name), with shares."""
    outcomes = receipts.select(
        "client_id",
        "topic",
        F.when(F.col("error").isNull(), F.lit("acked")).otherwise(exception_name("error")).alias("outcome"),
    )
    counts = outcomes.groupBy("client_id", "topic", "outcome").agg(F.count(F.lit(1)).alias("sends"))
    totals = counts.groupBy("client_id", "topic").agg(F.sum("sends").alias("_all"))
    return counts.join(totals, ["client_id", "topic"], "inner").select(
        "client_id", "topic", "outcome", "sends", (F.col("sends") / F.col("_all")).alias("share")
    )


def _unreceipted(log: DataFrame, receipts: DataFrame) -> DataFrame:
    acked_ids = _acked(receipts).select(*RECORD_ID).where(F.col("offset").isNotNull())
    return log.join(acked_ids, RECORD_ID, "left_anti")


def failed_sends(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Failed sends, with whether an unacknowledged record with the same content landed anyway."""
    # Only records with a failed send's topic and time can match; the rest of the log never shuffles.
    failed_at = receipts.where(F.col("error").isNotNull()).select("topic", F.col("sent_at").alias("timestamp"))
    candidates = log.join(failed_at.distinct(), ["topic", "timestamp"], "left_semi")
    landed = (
        _unreceipted(candidates, receipts)
        .select("topic", F.col("timestamp").alias("sent_at"), F.col("key").alias("_k"), F.col("value").alias("_v"))
        .dropDuplicates()
        .withColumn("_hit", F.lit(True))
    )
    failed = receipts.where(F.col("error").isNotNull()).withColumn(
        "_kb", F.col("key").cast("binary")
    ).withColumn("_vb", F.col("value").cast("binary"))
    cond = (
        (failed["topic"] == landed["topic"])
        & (failed["sent_at"] == landed["sent_at"])
        & failed["_kb"].eqNullSafe(landed["_k"])
        & failed["_vb"].eqNullSafe(landed["_v"])
    )
    return failed.join(landed, cond, "left").select(
        failed["receipt_id"],
        failed["client_id"],
        failed["topic"],
        failed["key"],
        failed["value"],
        failed["sent_at"],
        exception_name(failed["error"]).alias("exception"),
        exception_message(failed["error"]).alias("message"),
        F.coalesce(landed["_hit"], F.lit(False)).alias("written_anyway"),
    )


def receipt_log_reconciliation(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Per topic: acknowledged sends found, missing or mismatched in the log, and unexplained records."""
    recs = distinct_records(log, F.col("key").alias("_rk"), F.col("value").alias("_rv")).withColumn("_landed", F.lit(1))
    acked = _acked(receipts).select(
        *RECORD_ID, F.col("key").cast("binary").alias("_ak"), F.col("value").cast("binary").alias("_av"),
        # A record counts once, however many sends claim it.
        F.row_number().over(Window.partitionBy(*RECORD_ID).orderBy("receipt_id")).alias("_claim"),
    )
    both = recs.join(acked, RECORD_ID, "full")
    landed, claimed = F.col("_landed").isNotNull(), F.col("_claim").isNotNull()
    differs = ~(F.col("_ak").eqNullSafe(F.col("_rk")) & F.col("_av").eqNullSafe(F.col("_rv")))
    measures = {
        "acked": claimed,
        "acked_found": claimed & landed,
        "acked_missing": claimed & ~landed,
        "acked_mismatch": claimed & landed & differs,
        "records": landed & (F.coalesce("_claim", F.lit(1)) == 1),
        "records_acked": landed & (F.col("_claim") == 1),
        "records_unacked": landed & ~claimed,
    }
    counts = both.groupBy("topic").agg(*[F.count(F.when(condition, 1)).alias(name) for name, condition in measures.items()])
    # Topics whose sends all failed have receipts but no acknowledged one.
    nothing = receipts.select("topic").distinct().select("topic", *[F.lit(0).cast("long").alias(name) for name in measures])
    return counts.unionByName(nothing).groupBy("topic").agg(*[F.sum(name).alias(name) for name in measures])


def unreceipted_records(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Landed records no acknowledged send accounts for, with the producer named in their headers."""
    return distinct_records(
        _unreceipted(log, receipts),
        "timestamp",
        utf8("key").alias("product"),
        utf8("value").alias("raw_value"),
        _producer_header("headers").alias("producer"),
    )


def send_ack_latency(receipts: DataFrame) -> DataFrame:
    """Acknowledgement latency per client: nearest-rank percentiles, maximum and negative latencies.

    The percentiles are exact, and no task holds all of a client's latencies.
    """
    lat = _acked(receipts).select(
        "client_id", (F.unix_millis("acked_at") - F.unix_millis("sent_at")).alias("latency")
    )
    counts = lat.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("acked"),
        F.max("latency").alias("max_ms"),
        F.count(F.when(F.col("latency") < 0, 1)).alias("negative"),
    )
    ranks = nearest_ranks(lat, ["client_id"], "latency", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99})
    return counts.join(ranks, "client_id", "left").select(
        "client_id", "acked", "p50_ms", "p95_ms", "p99_ms", "max_ms", "negative"
    )


def producer_duplicate_sends(log: DataFrame) -> DataFrame:
    """Records a producer wrote twice: equal topic, producer, create time, key and value."""
    recs = distinct_records(
        log.where(F.col("timestamp_type") == 0),
        "timestamp",
        "key",
        "value",
        _producer_header("headers").alias("producer"),
    ).withColumn("_alike", F.xxhash64("topic", "producer", "timestamp", "key", "value"))
    # Most records have no double: a count by digest leaves few for which lists are built.
    several = recs.groupBy("_alike").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (
        recs.join(several, "_alike", "left_semi")
        .groupBy("topic", "producer", "timestamp", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list(F.struct("partition", "offset"))).alias("offsets"),
        )
        .where(F.col("copies") > 1)
        .select(
            "topic",
            "producer",
            "timestamp",
            utf8("key").alias("product"),
            utf8("value").alias("raw_value"),
            "copies",
            "offsets",
        )
    )


def arrival_gap_stats(receipts: DataFrame) -> DataFrame:
    """Gaps between a client's consecutive sends, checked against the feed's pacing."""
    sends = receipts.select("client_id", "receipt_id", "sent_at", F.unix_millis("sent_at").alias("_ms"))
    ordered = neighbor(
        sends,
        part=["client_id"],
        order=["sent_at", "receipt_id"],
        value="_ms",
        chunk=F.floor(F.col("_ms") / F.lit(SEND_CHUNK_MS)),
        out="_prev_ms",
    )
    gap = F.col("_ms") - F.col("_prev_ms")
    return ordered.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.count(gap).alias("gaps"),
        F.min(gap).alias("min_gap_ms"),
        F.max(gap).alias("max_gap_ms"),
        F.avg(gap).alias("mean_gap_ms"),
        F.try_divide(F.count(F.when((gap >= 0) & (gap <= FEED_MAX_GAP_MS), 1)), F.count(gap)).alias("paced_share"),
    )


def feed_uniformity_check(receipts: DataFrame) -> DataFrame:
    """Chi-square test of each client's acknowledged quantities against uniform 1 to 10."""
    counts = [
        F.count(F.when(F.col("value") == F.lit(text), 1)).alias(f"_o{i}")
        for i, text in enumerate(STANDARD_QUANTITY_TEXTS)
    ]
    per_client = _acked(receipts).groupBy("client_id").agg(F.count(F.lit(1)).alias("sends"), *counts)
    standard = sum((F.col(f"_o{i}") for i in range(len(STANDARD_QUANTITY_TEXTS))), F.lit(0))
    per_client = per_client.withColumn("standard", standard.cast("long"))
    expected = F.col("standard") / F.lit(len(STANDARD_QUANTITY_TEXTS))
    chi = sum(
        ((F.col(f"_o{i}") - expected) * (F.col(f"_o{i}") - expected) / expected
         for i in range(len(STANDARD_QUANTITY_TEXTS))),
        F.lit(0.0),
    )
    return per_client.select(
        "client_id",
        "sends",
        "standard",
        F.when(F.col("standard") > 0, chi).alias("chi_square"),
        ((F.col("sends") - F.col("standard")) / F.col("sends")).alias("nonstandard_share"),
    )


# --- entry points over a folder of tables -------------------------------------------------


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_send_receipts(spark, table_path(tables_dir, "send_receipts"))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, table_path(tables_dir, "order_log"))


def delivery_receipt_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_receipt_lines(_receipts(spark, tables_dir))


def send_outcome_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return send_outcome_summary(_receipts(spark, tables_dir))


def failed_sends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_sends(_receipts(spark, tables_dir), _log(spark, tables_dir))


def receipt_log_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipt_log_reconciliation(_receipts(spark, tables_dir), _log(spark, tables_dir))


def unreceipted_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreceipted_records(_log(spark, tables_dir), _receipts(spark, tables_dir))


def send_ack_latency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return send_ack_latency(_receipts(spark, tables_dir))


def producer_duplicate_sends_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return producer_duplicate_sends(_log(spark, tables_dir))


def arrival_gap_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_gap_stats(_receipts(spark, tables_dir))


def feed_uniformity_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_uniformity_check(_receipts(spark, tables_dir))


# --- The same results in DuckDB SQL ----------------------------------------------------------

DELIVERY_RECEIPT_LINES_SQL = """
SELECT receipt_id,
       CASE WHEN error IS NULL THEN 'out' ELSE 'err' END AS channel,
       CASE WHEN error IS NULL
            THEN 'Generated Event:(Product: "' || coalesce(key, 'null') || '"; Quantity: '
                 || coalesce(value, 'null') || ')'
            ELSE error END AS line
FROM send_receipts"""

_EXCEPTION = "trim(split_part(split_part(error, chr(10), 1), ':', 1), ' ' || chr(9) || chr(13))"

SEND_OUTCOME_SUMMARY_SQL = f"""
WITH o AS (SELECT client_id, topic,
                  CASE WHEN error IS NULL THEN 'acked' ELSE {_EXCEPTION} END AS outcome
           FROM send_receipts),
c AS (SELECT client_id, topic, outcome, count(*) AS sends FROM o GROUP BY ALL)
SELECT client_id, topic, outcome, sends,
       sends / sum(sends) OVER (PARTITION BY client_id, topic) AS share
FROM c"""

FAILED_SENDS_SQL = f"""
WITH acked AS (SELECT DISTINCT topic, "partition", "offset" FROM send_receipts
               WHERE error IS NULL AND "offset" IS NOT NULL),
un AS (SELECT DISTINCT l.topic, l."timestamp", l.key, l.value FROM order_log l
       ANTI JOIN acked a USING (topic, "partition", "offset")),
f AS (SELECT * FROM send_receipts WHERE error IS NOT NULL)
SELECT receipt_id, client_id, topic, key, value, sent_at, {_EXCEPTION} AS exception,
       CASE WHEN strpos(split_part(error, chr(10), 1), ':') > 0
            THEN trim(substr(split_part(error, chr(10), 1),
                             strpos(split_part(error, chr(10), 1), ':') + 1), ' ' || chr(9) || chr(13))
            ELSE '' END AS message,
       EXISTS (SELECT 1 FROM un WHERE un.topic = f.topic AND un."timestamp" = f.sent_at
               AND un.key IS NOT DISTINCT FROM encode(f.key)
               AND un.value IS NOT DISTINCT FROM encode(f.value)) AS written_anyway
FROM f"""

RECEIPT_LOG_RECONCILIATION_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM order_log),
ak AS (SELECT topic, "partition", "offset", encode(key) AS k, encode(value) AS v
       FROM send_receipts WHERE error IS NULL),
m AS (SELECT ak.topic, r."offset" IS NOT NULL AS found,
             r."offset" IS NOT NULL AND NOT (ak.k IS NOT DISTINCT FROM r.key
                                          AND ak.v IS NOT DISTINCT FROM r.value) AS mismatch
      FROM ak LEFT JOIN rec r USING (topic, "partition", "offset")),
pr AS (SELECT topic, count(found) AS acked, count(*) FILTER (WHERE found) AS acked_found,
              count(*) FILTER (WHERE NOT found) AS acked_missing,
              count(*) FILTER (WHERE mismatch) AS acked_mismatch
       FROM (SELECT DISTINCT topic FROM send_receipts) LEFT JOIN m USING (topic) GROUP BY topic),
pl AS (SELECT topic, count(*) AS records,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ak WHERE ak.topic = rec.topic
                 AND ak."partition" = rec."partition" AND ak."offset" = rec."offset")) AS records_acked
       FROM rec GROUP BY topic)
SELECT coalesce(pr.topic, pl.topic) AS topic, coalesce(acked, 0) AS acked,
       coalesce(acked_found, 0) AS acked_found, coalesce(acked_missing, 0) AS acked_missing,
       coalesce(acked_mismatch, 0) AS acked_mismatch, coalesce(records, 0) AS records,
       coalesce(records_acked, 0) AS records_acked,
       coalesce(records, 0) - coalesce(records_acked, 0) AS records_unacked
FROM pr FULL JOIN pl ON pr.topic = pl.topic"""

UNRECEIPTED_RECORDS_SQL = """
WITH acked AS (SELECT DISTINCT topic, "partition", "offset" FROM send_receipts
               WHERE error IS NULL AND "offset" IS NOT NULL),
rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, headers FROM order_log)
SELECT topic, "partition", "offset", "timestamp", decode(key) AS product, decode(value) AS raw_value,
       decode(list_filter(headers, lambda h: h.key = 'producer')[1].value) AS producer
FROM rec ANTI JOIN acked USING (topic, "partition", "offset")"""

SEND_ACK_LATENCY_SQL = """
WITH l AS (SELECT client_id, epoch_ms(acked_at) - epoch_ms(sent_at) AS latency
           FROM send_receipts WHERE error IS NULL)
SELECT client_id, count(*) AS acked,
       quantile_disc(latency, 0.5) AS p50_ms, quantile_disc(latency, 0.95) AS p95_ms,
       quantile_disc(latency, 0.99) AS p99_ms, max(latency) AS max_ms,
       count(*) FILTER (WHERE latency < 0) AS negative
FROM l GROUP BY client_id"""

PRODUCER_DUPLICATE_SENDS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value, headers
             FROM order_log WHERE timestamp_type = 0),
p AS (SELECT *, decode(list_filter(headers, lambda h: h.key = 'producer')[1].value) AS producer FROM rec)
SELECT topic, producer, "timestamp", decode(key) AS product, decode(value) AS raw_value,
       count(*) AS copies,
       list_sort(list({'partition': "partition", 'offset': "offset"})) AS offsets
FROM p GROUP BY topic, producer, "timestamp", key, value HAVING count(*) > 1"""

ARRIVAL_GAP_STATS_SQL = """
WITH s AS (SELECT client_id, epoch_ms(sent_at) - lag(epoch_ms(sent_at)) OVER
             (PARTITION BY client_id ORDER BY sent_at, receipt_id) AS gap FROM send_receipts)
SELECT client_id, count(*) AS sends, count(gap) AS gaps, min(gap) AS min_gap_ms,
       max(gap) AS max_gap_ms, avg(gap) AS mean_gap_ms,
       CASE WHEN count(gap) > 0 THEN count(*) FILTER (WHERE gap BETWEEN 0 AND 1999) / count(gap) END
         AS paced_share
FROM s GROUP BY client_id"""

FEED_UNIFORMITY_CHECK_SQL = """
WITH a AS (SELECT client_id, value FROM send_receipts WHERE error IS NULL),
t AS (SELECT unnest(['1.0','2.0','3.0','4.0','5.0','6.0','7.0','8.0','9.0','10.0']) AS text),
c AS (SELECT client_id, count(*) AS sends,
             count(*) FILTER (WHERE value IN ('1.0','2.0','3.0','4.0','5.0','6.0','7.0','8.0',
                                              '9.0','10.0')) AS standard
      FROM a GROUP BY client_id),
o AS (SELECT c.client_id, t.text,
             (SELECT count(*) FROM a WHERE a.client_id = c.client_id AND a.value = t.text) AS o,
             c.standard / 10.0 AS e
      FROM c, t)
SELECT c.client_id, sends, standard,
       CASE WHEN standard > 0 THEN (SELECT sum((o - e) * (o - e) / e) FROM o
                                     WHERE o.client_id = c.client_id) END AS chi_square,
       (sends - standard) / sends AS nonstandard_share
FROM c"""
