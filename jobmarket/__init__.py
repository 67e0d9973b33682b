"""Job-market analytics on Spark.

Turns stored job-board pages into posting records, validates language-model
replies into structured insights, normalises locations, detects duplicates and
computes market and data-quality tables.  Every operator is a DataFrame
transformation; the only Python stages are the HTML parse pass and the
caller-supplied model call.

Sub-packages:

* ``sources``   - explicit table schemas, typed reads and versioned writes.
* ``functions`` - column expressions (text, locations, roles, screens).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - named jobs over a folder of tables, ``job(spark, tables_dir)``.
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

# Ship the package's code to Python workers with each task, so executors
# need neither the package installed nor its folder on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
