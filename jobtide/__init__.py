"""Job-posting analytics on Spark: from raw crawled pages to marts, reports and models."""

__version__ = "0.1.0"
