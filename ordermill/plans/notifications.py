"""Notifications that people can read, instead of one for every large order.

After a notification about a product its further alerts are held back for a while and
counted.  Which alert opens the next notification depends on the one before, all the way
back to the first, so a busy product's alerts can't simply be cut up.  Instead each hour
first works out, for every alert that might open its first notification, which alert
would open its last one.  Following these short tables from hour to hour tells each hour
where the latest notification stands, and then all hours are settled side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.plans.alerts import large_order_alerts
from ordermill.sources.tables import read_order_log, table_path

QUIET_MS = 10 * 60_000
HOUR_MS = 3_600_000
PRODUCT = ["topic", "product"]
NEVER = -(1 << 62)  # as the time of a notification: none so far


def last_openings(times: np.ndarray, begin: int, quiet: int) -> tuple[list[int], list[int]]:
    """For alerts that may open a span's first notification, the opening time of its last one.

    ``times`` are sorted.  Of alerts with the same outcome only the latest is given.
    """
    following = np.searchsorted(times, times + quiet)
    last = np.where(following < len(times), following, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    first = min(int(np.searchsorted(times, begin + quiet)) + 1, len(times))
    outcome = times[last[:first]]
    ends = np.flatnonzero(np.r_[outcome[1:] != outcome[:-1], True])
    return times[ends].tolist(), outcome[ends].tolist()


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of many whole groups at a time, and where each begins; ``nth`` counts a group's rows from 1."""
    held: list[pd.DataFrame] = []
    begins = lambda rows: np.flatnonzero(rows["nth"].to_numpy() == 1)
    for batch in batches:
        starts = begins(batch)
        if len(starts):
            held.append(batch.iloc[: starts[-1]])
            rows = pd.concat(held, ignore_index=True)
            if len(rows):
                yield rows, begins(rows)
            held = []
            batch = batch.iloc[starts[-1] :]
        held.append(batch)
    rows = pd.concat(held, ignore_index=True) if held else ()
    if len(rows):
        yield rows, begins(rows)


def in_order(rows: DataFrame, group: list[str], *order: str) -> DataFrame:
    """The rows of each group one after the other and in order, with ``nth``."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def alert_notifications(log: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    """One row per notification: its opening alert, how many were held back, and the greatest quantity."""
    span = max(HOUR_MS, quiet_ms)
    alerts = large_order_alerts(log).select(
        *PRODUCT, "partition", "offset", "quantity", F.unix_millis("timestamp").alias("ms")
    ).withColumn("span", F.floor(F.col("ms") / span))

    def outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, begins in whole_groups(batches):
            times, spans = rows["ms"].to_numpy(), rows["span"].to_numpy()
            found = [last_openings(own, int(n) * span, quiet_ms) for own, n in zip(np.split(times, begins[1:]), spans[begins])]
            starts, ends = zip(*found)
            yield rows.iloc[begins][[*PRODUCT, "span"]].assign(starts=starts, ends=ends)

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _ in whole_groups(batches):
            latest, before = NEVER, []
            for nth, starts, ends in zip(rows["nth"], rows["starts"], rows["ends"]):
                latest = NEVER if nth == 1 else latest
                before.append(latest)
                place = int(np.searchsorted(starts, latest + quiet_ms))
                latest = int(ends[place]) if place < len(ends) else latest
            yield rows[[*PRODUCT, "span"]].assign(latest=before)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, begins in whole_groups(batches):
            times, latest = rows["ms"].to_numpy(), rows["latest"].to_numpy()
            firsts, opened = [], []  # where the alerts of a notification begin, and when it was opened
            for begin, own in zip(begins.tolist(), np.split(times, begins[1:])):
                at = int(np.searchsorted(own, latest[begin] + quiet_ms))
                if at:  # these belong to a notification of an earlier span
                    firsts.append(begin)
                    opened.append(latest[begin])
                while at < len(own):
                    firsts.append(begin + at)
                    opened.append(own[at])
                    at = int(np.searchsorted(own, own[at] + quiet_ms))
            parts = rows.iloc[firsts][[*PRODUCT, "partition", "offset"]].astype({"partition": "Int32", "offset": "Int64"})
            parts.loc[times[firsts] != opened, ["partition", "offset"]] = pd.NA
            yield parts.assign(
                opened=opened,
                alerts=np.diff(np.r_[firsts, len(rows)]),
                most=np.maximum.reduceat(rows["quantity"].to_numpy(), firsts),
            )

    key = "topic string, product string"
    tables = in_order(alerts, [*PRODUCT, "span"], "ms").mapInPandas(
        outcomes, f"{key}, span bigint, starts array<bigint>, ends array<bigint>"
    )
    before = in_order(tables, PRODUCT, "span").mapInPandas(follow, f"{key}, span bigint, latest bigint")
    before = before.toDF("_topic", "_product", "_span", "latest")
    same = (F.col("topic") == F.col("_topic")) & F.col("product").eqNullSafe(F.col("_product")) & (F.col("span") == F.col("_span"))
    known = alerts.join(before, same).drop("_topic", "_product", "_span")
    parts = in_order(known, [*PRODUCT, "span"], "ms", "partition", "offset").mapInPandas(
        settle, f"{key}, partition int, offset bigint, opened bigint, alerts bigint, most double"
    )
    whole = parts.groupBy(*PRODUCT, "opened").agg(
        F.max("partition").alias("partition"), F.max("offset").alias("offset"), F.sum("alerts").alias("n"), F.max("most").alias("most")
    )
    return whole.select(
        "topic", "partition", "offset", "product",
        F.timestamp_millis("opened").alias("opened_at"),
        (F.col("n") - 1).alias("held_back"),
        F.col("most").alias("max_quantity"),
    )


def alert_notifications_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_notifications(read_order_log(spark, table_path(tables_dir, "order_log")))
