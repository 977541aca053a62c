"""Bounded training samples, drawn by a hash of the id so that every run draws the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def stratified_sample(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each ``group``, all rows of a smaller one.

    ``group`` must have few values (classes, languages): their counts go to
    the driver.  Rows with a null ``key`` or ``group`` are left out.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(group).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    if not counts:
        return rows
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    shares = [x for value, n in counts.items() for x in (F.lit(value), F.lit(per_group / n))]
    return rows.where(draw < F.create_map(*shares)[F.col(group)])
