"""fleetspark: vehicle telemetry ingest, duty-period cleaning, feature engineering and load
classification as Spark jobs.

The package is organised by role:

* ``functions``  -- column expressions (parsing, typing, scalar features); no actions.
* ``sources``    -- readers and writers: raw log lines, consolidated files, uploads, the stored table.
* ``operators``  -- DataFrame -> DataFrame transforms (duty windows, label cleaning, features,
  ingest checks, preprocessing estimators, metrics) and the skew-safe sequence primitive.
* ``plans``      -- end-to-end jobs that chain operators over the input tables.
* ``streaming``  -- the continuous upload ingest.
"""

__version__ = "0.1.0"
