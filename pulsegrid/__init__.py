"""pulsegrid: application-event analytics on Spark.

Jobs for ingesting HTTP events, alerting on error events, counting warning
bursts, archiving the raw stream, loading the archive into a cleansed
warehouse table, windowed ticker averages, and a fraud-model pipeline
(features, training, evaluation, bias and Shapley checks).

Every operator is a ``DataFrame -> DataFrame`` function that works on batch
and streaming frames alike; jobs in :mod:`pulsegrid.streaming` and
:mod:`pulsegrid.plans` wire them to sources and sinks.
"""

__version__ = "0.1.0"
