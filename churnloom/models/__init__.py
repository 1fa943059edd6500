"""Statistical models that are fitted with Spark aggregations or MLlib and score rows within their partitions."""
