"""Order-dependent operators that never sort a whole partition in one task.

Offsets, commit times and send times define an order within a topic
partition, a consumer group's partition or a producer client.  One such
group may hold a large share of all rows, so these operators cut the order
into chunks (a chunk column computed from the order, such as
``offset >> 16`` or the hour of a timestamp) and combine two small steps:

* a window *within* each chunk, whose size is bounded by the chunk width;
* a window over a *chunk table* with one row per chunk, which carries what
  earlier (or later) chunks contribute.

The chunk table's join back to the rows is on the same keys as the
per-chunk window, so the rows shuffle once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_BITS = 16  # 65,536 offsets per chunk


def offset_chunk(offset: str = "offset", bits: int = DEFAULT_CHUNK_BITS) -> Column:
    """Chunk of an offset: ``offset >> bits``."""
    return F.shiftright(F.col(offset), bits)


def running_max_before(
    rows: DataFrame,
    *,
    part: list[str],
    order: str,
    value: str,
    chunk: Column,
    out: str,
    overall: str | None = None,
    copies: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``part`` earlier in ``order``.

    ``order`` must be unique within ``part``; ``chunk`` must not decrease
    with ``order``.  Null for a part's first row.  ``overall`` names one more
    column for the greatest ``value`` of the whole part, which the chunk table
    has at hand.  With ``copies``, rows of the same ``order`` are equal and count once.
    They are next to each other where their chunk is sorted, so dropping them takes no
    shuffle or table of its own; they travel there, which is cheap as long as replays
    are a small part of the rows.
    """
    keys = part + ["_chunk"]
    chunked = rows.withColumn("_chunk", chunk)
    per_chunk = chunked.groupBy(*keys).agg(F.max(value).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = [F.max("_chunk_max").over(earlier_chunks).alias("_before")]
    if overall:
        carried.append(F.max("_chunk_max").over(Window.partitionBy(*part)).alias(overall))
    prefix = per_chunk.select(*keys, *carried)
    in_chunk = Window.partitionBy(*keys).orderBy(order)
    within = F.max(value).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_within")
    if copies:
        chunked = chunked.select("*", within, F.lag(order).over(in_chunk).alias("_previous"))
        chunked = chunked.where(~F.col(order).eqNullSafe(F.col("_previous"))).drop("_previous")
    else:
        chunked = chunked.select("*", within)
    return (
        chunked.join(prefix, keys, "inner")
        .withColumn(out, F.greatest("_before", "_within"))
        .drop("_chunk", "_within", "_before")
    )


def neighbor(
    rows: DataFrame,
    *,
    part: list[str],
    order: list[str],
    value: str,
    chunk: Column,
    out: str,
    following: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or, with ``following``, next) row in ``order``.

    ``value`` must not be null.  ``chunk`` must not decrease along ``order``.
    The chunk's last (or first) value comes from the same sorted window as
    the in-chunk neighbour, so the chunk table is a plain numeric aggregate.
    """
    keys = part + ["_chunk"]
    in_chunk = Window.partitionBy(*keys).orderBy(*order)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if following:
        inside, edge = F.lead(value).over(in_chunk), F.first(value).over(whole_chunk)
    else:
        inside, edge = F.lag(value).over(in_chunk), F.last(value).over(whole_chunk)
    marked = rows.withColumn("_chunk", chunk).withColumn("_inside", inside).withColumn("_edge", edge)
    per_chunk = marked.groupBy(*keys).agg(F.max("_edge").alias("_edge"))
    by_chunk = Window.partitionBy(*part).orderBy("_chunk")
    across = F.lead("_edge").over(by_chunk) if following else F.lag("_edge").over(by_chunk)
    adjacent = per_chunk.select(*keys, across.alias("_adjacent"))
    return (
        marked.drop("_edge")
        .join(adjacent, keys, "inner")
        .withColumn(out, F.coalesce("_inside", "_adjacent"))
        .drop("_chunk", "_inside", "_adjacent")
    )


def count_below(
    items: DataFrame,
    probes: DataFrame,
    *,
    part: list[str],
    position: str,
    chunk_bits: int = DEFAULT_CHUNK_BITS,
) -> DataFrame:
    """For each probe, the number of ``items`` of its ``part`` whose ``position`` is below the probe's.

    ``items`` hold ``part`` and ``position`` (one row per item); ``probes``
    hold ``part``, ``position`` and any other columns, and get a ``below``
    column.  Items and probes are merged into one ordered stream, so the
    cost is one pass over both rather than items times probes.
    """
    probe_cols = [c for c in probes.columns if c not in part + [position]]
    types = dict(probes.dtypes)
    marked_items = items.select(
        *part,
        position,
        *[F.lit(None).cast(types[c]).alias(c) for c in probe_cols],
        F.lit(1).alias("_is_item"),
    )
    marked_probes = probes.select(*part, position, *probe_cols, F.lit(0).alias("_is_item"))
    merged = marked_items.unionByName(marked_probes).withColumn(
        "_chunk", F.shiftright(F.col(position), chunk_bits)
    )
    keys = part + ["_chunk"]
    per_chunk = merged.groupBy(*keys).agg(F.sum("_is_item").alias("_n"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_chunk.select(
        *keys, F.coalesce(F.sum("_n").over(earlier_chunks), F.lit(0)).alias("_prefix")
    )
    # Probes sort before items at the same position, so an item at the
    # probe's position is not counted as below it.
    so_far = Window.partitionBy(*keys).orderBy(position, "_is_item").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        merged.withColumn("_within", F.sum("_is_item").over(so_far))
        .where(F.col("_is_item") == 0)
        .join(prefix, keys, "inner")
        .select(*part, position, *probe_cols, (F.col("_prefix") + F.col("_within")).alias("below"))
    )
