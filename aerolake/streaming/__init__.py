"""Structured Streaming jobs that incrementally update stored tables.

The feed delivers duplicates and events more than a day late, and no event may be dropped or counted
twice. A watermark cannot guarantee that, and without one Spark's state store would grow without bound.
Most jobs therefore keep their state in a time-partitioned table, and each micro-batch reads only the
partitions it affects. Results are independent of arrival order, batch boundaries and restarts.

Every job module exposes ``start(stream, lake, every=None)``. Without ``every`` the query processes all
available data and stops; with a trigger interval such as ``"1 hour"`` it keeps running.
"""
