"""Shipment telemetry analytics on Spark.

The package turns raw shipment data -- sensor readings sent by parcel
trackers, order exports and known-location documents -- into counts,
location matches, sliding-window speed summaries and timed event patterns
(a dropped parcel, a shipment in flight).  Every operator is a function
from DataFrames to DataFrames built from Spark's own expressions, so the
same code serves batch tables and Structured Streaming.

Sub-packages:

* ``sources``   -- readers and writers: delimited exports, document
  collections, text-line exports and the reading feed.
* ``functions`` -- column expressions shared by the operators (missing
  markers, number grammar, coordinate cells, line splitting).
* ``operators`` -- the table transforms: cleaning, counting, location
  matching, sliding windows, followed-by patterns and alerts.
* ``plans``     -- end-to-end batch jobs and the named queries that run
  them over a folder of tables.
* ``streaming`` -- the streaming jobs over the reading feed, with
  checkpointed, restartable sinks.
"""

__version__ = "0.1.0"
