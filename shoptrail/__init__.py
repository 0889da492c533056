"""shoptrail: batch and streaming analytics for shopping clickstream events on Spark.

An event is one user's action on a product: ``user_id, product_id, category_id,
behavior, ts`` (epoch seconds, UTC). The package cleans, profiles and samples raw
event files, lands lines by event date, builds five day-partitioned result tables
("marts"), keeps live metrics with Structured Streaming and answers report queries.

Every job is a DataFrame plan; nothing event-sized passes through the Spark driver.
"""

__version__ = "0.1.0"
