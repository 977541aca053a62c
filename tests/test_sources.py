"""Synthetic feed records, keyed publishing and Kafka-shaped rows."""

import datetime as dt

from pyspark.sql import functions as F

from ordermill.plans.records import republish_clean_orders
from ordermill.plans.windows import window_average_final
from ordermill.sources.publish import publish_to_folder, read_published
from ordermill.sources.synthetic import FEED_PRODUCTS, synthetic_order_records
from ordermill.sources.tables import ORDER_LOG_SCHEMA
from tests.compare import _rows, spark_rows


def test_synthetic_records_follow_the_feed(spark):
    n = 4000
    recs = synthetic_order_records(spark, n, seed=7, partitions=2, chunk_bits=6)
    assert [(f.name, f.dataType) for f in recs.schema] == [
        (f.name, f.dataType) for f in ORDER_LOG_SCHEMA
    ]
    rows = recs.collect()
    assert len(rows) == n
    products = [r.key.decode() for r in rows]
    assert set(products) == set(FEED_PRODUCTS)
    assert abs(products.count(FEED_PRODUCTS[0]) - n / 2) < 4 * (n / 4) ** 0.5
    quantities = [r.value.decode() for r in rows]
    assert set(quantities) == {f"{q}.0" for q in range(1, 11)}
    for p in (0, 1):
        offsets = sorted(r.offset for r in rows if r.partition == p)
        assert offsets == list(range(len(offsets)))
    # Equal keys share a partition.
    assert len({(r.key, r.partition) for r in rows}) == len(set(products))
    times = sorted(r.timestamp for r in rows)
    gaps = [(b - a) / dt.timedelta(milliseconds=1) for a, b in zip(times, times[1:])]
    assert min(gaps) >= 0 and max(gaps) <= 1999
    again = synthetic_order_records(spark, n, seed=7, partitions=2, chunk_bits=6)
    assert _rows(spark_rows(again)) == _rows(spark_rows(recs))
    assert window_average_final(recs).count() > 0


def test_published_records_read_back_and_keep_keys_together(spark, tmp_path):
    recs = synthetic_order_records(spark, 2000, seed=3, partitions=3, chunk_bits=6)
    clean = republish_clean_orders(recs)
    folder = str(tmp_path / "out")
    publish_to_folder(clean, folder, partitions=4)
    back = read_published(spark, folder)
    assert _rows(spark_rows(back.select(*clean.columns))) == _rows(spark_rows(clean))
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(F.collect_set("key").alias("keys"))
    keys_seen = [k for r in per_file.collect() for k in r.keys]
    assert len(keys_seen) == len(set(keys_seen))


def test_dirty_synthetic_records(spark):
    from ordermill.plans.records import duplicate_landings, quarantine_bad_orders
    from ordermill.plans.windows import late_orders

    recs = synthetic_order_records(spark, 3000, seed=5, partitions=2, chunk_bits=6,
                                   late_share=0.2, bad_share=0.05, replay_share=0.1)
    distinct = recs.select("topic", "partition", "offset").distinct().count()
    assert distinct == 3000
    assert 200 < duplicate_landings(recs).count() < 400
    assert 80 < quarantine_bad_orders(recs).count() < 230
    assert late_orders(recs).count() > 0
