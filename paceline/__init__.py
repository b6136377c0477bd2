"""paceline: fitness-activity analytics on Spark.

Landed API responses become time-windowed NDJSON snapshots, snapshots load into a
typed activities table, and the table feeds gap-free daily running and cycling
series plus chart-ready point tables, for one athlete or for many at once.

Subpackages:

* ``functions``  Column expressions (UTC days, pace, speed, JSON helpers).
* ``sources``    Table schema, Parquet/NDJSON readers and versioned publishing.
* ``operators``  DataFrame-to-DataFrame building blocks (spines, rollups, paging).
* ``plans``      The jobs a data team runs, composed from the operators.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
