"""clickweave: clickstream session analytics on Spark.

Groups shop events into gap sessions (per category and user, split by an
inactivity gap) and into product visits (per user, split by a change of
product), and builds reports on top of them: session medians and quantiles,
per-user time bands, top products by dwell time, data-quality profiles,
CSV export loading and streaming maintenance of the same tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own window, aggregate and join operators, so plans run unchanged on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
