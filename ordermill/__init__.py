"""Order-stream analytics on Spark.

The package answers the questions an order-event platform asks of its keyed
order topics: which orders are large, what each product's average order size
is per tumbling window once that window has closed, which records arrived
late, were landed twice or could not be parsed, where consumer groups stand,
and how producers' delivery callbacks line up with what reached the log.

Every job is a plain ``DataFrame -> DataFrame`` function, so the same logic
runs on stored tables and, where it makes sense, on Structured Streaming
sources.  Sub-packages:

``sources``    explicit schemas and readers for the landed order log, the
               producers' delivery receipts and the consumers' offset commits,
               plus Kafka readers and writers.
``functions``  column expressions: text decoding, quantity parsing, number and
               instant formatting, product-key canonicalisation, line layouts.
``operators``  reusable relational building blocks: record de-duplication,
               the per-partition lateness rule, tumbling-window aggregation.
``plans``      the batch jobs, one function per report.
``streaming``  the continuous jobs, each checkpointed and restartable.
"""

import sys

from pyspark import cloudpickle

# Ship the package's pandas functions to Python workers by value, so
# executors run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
