"""The zero-grace lateness rule on tumbling windows, per topic partition.

Within each topic partition, records are taken in offset order.  A record's
*stream time* is the greatest timestamp among the earlier records that were
kept; a record is late, and dropped, when its window ends at or before that
stream time.

A dropped record's timestamp lies before its window's end, which is at or
before the stream time, so dropping it never changes the running maximum.
Stream time is therefore simply the running maximum over *all* earlier
candidates, which Spark computes without any per-record state.

A busy partition can hold a large share of all records, so the running
maximum is not computed by sorting whole partitions in one task.  Offsets
are cut into fixed-size chunks: a small aggregate gives each chunk's
greatest timestamp, a window over that chunk table gives the maximum of all
earlier chunks, and a window within each chunk (at most ``chunk_offsets``
records) adds the maximum of earlier records of the same chunk.  The chunk
table has one row per chunk.  Copies of a record are removed where its chunk
comes together, so the records shuffle once.

A window is *closed*, and its result final, once its partition's last stream
time has reached its end.  The chunk table gives that time too, so each record
knows whether its window closes and no join follows the window aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import window_start
from ordermill.operators.ordered import DEFAULT_CHUNK_BITS, offset_chunk, running_max_before

PARTITION_ID = ["topic", "partition"]


@dataclass(frozen=True)
class LatenessSplit:
    """Candidates annotated with the lateness rule.

    ``records``: the candidates with ``window_start``, ``window_end``,
    ``stream_time`` (null for a partition's first record), ``late`` and
    ``closed`` (their window has ended in the partition's last stream time).
    """

    records: DataFrame

    @property
    def kept(self) -> DataFrame:
        return self.records.where(~F.col("late"))

    @property
    def dropped(self) -> DataFrame:
        return self.records.where(F.col("late"))

    @property
    def final(self) -> DataFrame:
        """Kept records of closed windows."""
        return self.kept.where("closed")


def split_late(
    candidates: DataFrame,
    window_ms: int,
    *,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
) -> LatenessSplit:
    """Apply the zero-grace rule to candidates.

    ``candidates`` needs topic, partition, offset and timestamp; other columns
    are carried along.  Rows of one offset must be equal and count once.
    """
    with_time = running_max_before(
        candidates,
        part=PARTITION_ID,
        order="offset",
        value="timestamp",
        chunk=offset_chunk("offset", chunk_bits),
        out="stream_time",
        overall="_last_stream_time",
        copies=True,
    )
    start = window_start("timestamp", window_ms)
    records = (
        with_time.withColumn("window_start", start)
        .withColumn("window_end", F.timestamp_millis(F.unix_millis(start) + F.lit(window_ms)))
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False)))
        .withColumn("closed", F.col("window_end") <= F.col("_last_stream_time"))
        .drop("_last_stream_time")
    )
    return LatenessSplit(records)
