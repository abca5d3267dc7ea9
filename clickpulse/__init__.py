"""clickpulse: clickstream analytics for an online shop, built on Spark.

The package turns raw user-behavior events (page views, favourites, carts and
purchases) into typed tables, ranks the most-viewed items over sliding
event-time windows, publishes cleaned events and leaderboards as JSON
messages, archives events by year and month, and loads or exports CSV
history. Every job is a Spark DataFrame or Structured Streaming plan.

Sub-packages:

* ``functions``  column expressions (time arithmetic, JSON codecs)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    tables, topics, archive and CSV readers and writers
* ``streaming``  the long-running streaming jobs
* ``plans``      named jobs over a folder of input tables
"""

from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA

__all__ = ["EVENT_COLUMNS", "EVENT_SCHEMA"]
