"""The named jobs.

Every job takes a ``SparkSession`` and ``root``, the folder holding the
project's tables as ``<name>.parquet``, plus keyword parameters, and
returns a DataFrame.  Jobs that must write (publish records, store
documents, write a book snapshot) write to a location given by a keyword
argument, or to a fresh folder under the session's checkpoint directory.
"""
