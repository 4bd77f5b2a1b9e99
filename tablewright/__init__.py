"""tablewright: lakehouse curation operators on Apache Spark.

Quality rules with quarantine, profiling, personal-data masking, slowly changing
dimensions, snapshot reconciliation, skew-safe joins, window analytics,
incremental ingestion and run monitoring, all as DataFrame-to-DataFrame
operators that Catalyst plans and Spark executes.
"""

__version__ = "0.1.0"
