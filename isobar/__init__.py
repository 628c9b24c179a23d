"""isobar: a Spark-native weather observation pipeline.

The package turns logged weather API responses into observation messages,
archives the message topic with Structured Streaming, and runs the
monitoring and analytics jobs a data team needs on top of both: response
classification, archive auditing, deduplicated observation series,
time-series checks, spatial joins and simple models.

Every job is a DataFrame transform built from Spark SQL expressions, so the
same code runs in batch and streaming and Catalyst plans the physical work.
"""

__version__ = "0.1.0"
