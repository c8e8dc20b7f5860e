"""marquee: Spark jobs for a movie store's event topics, catalog files and sign-ups.

The package turns raw topic records (Avro bodies behind a 5-byte header),
catalog text files and sign-up forms into typed tables, warehouse loads,
quarantine reports and event-time metrics, as batch DataFrame jobs and as
Structured Streaming queries.
"""

__version__ = "0.1.0"
