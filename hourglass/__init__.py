"""hourglass: Spark-native analytics for marketplace prices and personal activity logs.

The library turns raw hourly listing snapshots, trade histories, device tracker events,
wearable and meal logs and location timelines into analysis-ready tables.  Every operator
is a ``DataFrame -> DataFrame`` transformation built from Spark SQL expressions, so Catalyst
plans, prunes and parallelises the work; ``hourglass.plans`` composes them into the
end-to-end jobs (one function per job, taking a ``SparkSession`` and a data folder).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
