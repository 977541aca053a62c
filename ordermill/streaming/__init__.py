"""Continuous jobs over the order topics, built on Structured Streaming.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job restarts where it left off.  Outputs are append-only (see
``ordermill.streaming.sinks``): record outputs go through Spark's
exactly-once file sink, keyed tables are changelogs read as their latest row
per key.  No job deletes or overwrites what an earlier run wrote.
"""
