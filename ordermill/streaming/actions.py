"""Run a caller's action on every micro-batch of a stream.

The action receives each batch as a DataFrame and its batch id; it is the
place for sinks that Spark does not provide.  Spark may run a batch again
after a failure, so an action should be idempotent for a given batch id
(for example, write to a location named by the id that it creates itself).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_with_action(
    rows: DataFrame,
    action: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    *,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``rows`` as a stream whose batches are handed to ``action``."""
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(action)
        .option("checkpointLocation", checkpoint_dir)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
