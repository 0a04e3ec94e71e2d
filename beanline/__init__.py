"""beanline: Spark jobs for a coffee chain's order, store, customer and event data.

The package is a set of plain ``DataFrame -> DataFrame`` operators (``operators``),
column functions (``functions``), readers and writers (``sources``), streaming jobs
(``streaming``) and the named reports and jobs built from them (``plans``).
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside Spark tasks (Arrow batch codecs, pandas user
# functions) are shipped with the task by value, so executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
