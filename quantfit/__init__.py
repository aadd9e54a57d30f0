"""quantfit: conditional quantile models for large tables, built on Spark DataFrames.

The package cleans raw dealer exports, profiles and encodes listing columns,
and fits linear quantile regressions by correcting a small exact pilot fit with
one Newton-type step whose sums are taken over the whole table.

Subpackages:

* ``sources``   - reading and writing exports, CSV folders, ZIP archives and saved metadata
* ``functions`` - column expressions (text rules, hashing) and small scalar maths
* ``operators`` - DataFrame-to-DataFrame building blocks (encoding, sums, fits)
* ``plans``     - whole jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming versions of the cleaning and summing jobs
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Task code (pandas and Arrow functions) travels with each job by value, so
    # executors run it without the package being installed on them.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
