"""Spark jobs for shipping-container data.

The package covers three areas of work, each as DataFrame jobs that read
whole tables and let Spark partition and shuffle the work:

* container numbers: enumerate, generate and validate ISO 6346 numbers and
  publish them to a keyed feed;
* tracking: route the carrier feed, build lookup URLs, filter raw tracking
  responses into usable per-carrier documents and report on lookups;
* capacity sharing: decode a ledger of supply and demand requests, keep the
  request book and match each new request first-fit by date containment and
  capacity, in batch and on a stream.

Subpackages: ``sources`` (readers and sinks with declared schemas),
``functions`` (column expressions and small per-row helpers),
``operators`` (DataFrame-in, DataFrame-out building blocks), ``plans``
(the named jobs, each taking a session and a folder of tables) and
``streaming`` (the continuous versions).
"""

__version__ = "0.1.0"
