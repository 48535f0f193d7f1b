"""Counter-telemetry analytics on Spark.

Lands raw interface polls with lineage, types and deduplicates them, turns
consecutive cumulative counter readings into per-interval traffic while telling
counter wraps from device reboots, and reports throughput, utilisation, time above a
threshold and counter health, with data-quality checks, CSV export and load-once
ingestion of staged files.
"""

__version__ = "0.1.0"
