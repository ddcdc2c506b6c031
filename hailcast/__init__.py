"""hailcast: ride-hailing analytics and demand forecasting on Apache Spark.

Every operator is a function from DataFrames to a DataFrame, so callers compose them
lazily and Catalyst plans the whole job: scans are pruned and filtered at the Parquet
reader, aggregations combine map-side before their shuffle, and windows over the
hourly rollup are partitioned by city.
"""

__version__ = "0.1.0"
