"""estrato: DataFrame operators and jobs for a layered (Bronze, Silver, Gold) literacy-indicator lake.

The package is organised by role:

* ``estrato.functions``  column expressions (key normalisation, rounding, flags, event parsing);
* ``estrato.operators``  table-to-table operators that work on any DataFrame, column names as arguments;
* ``estrato.sources``    readers and writers: source tables, dated snapshots, landed event logs;
* ``estrato.plans``      the literacy lake itself: extracts, Silver and Gold tables, analyses, layer jobs;
* ``estrato.streaming``  Structured Streaming jobs over the event feed.
"""

__version__ = "0.1.0"
