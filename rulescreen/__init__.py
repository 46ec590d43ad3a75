"""Screen large grids of trading rules against daily prices with Apache Spark.

A rule is called a *branch*. ``rsi-3-AAA-<-25-1-BBB`` means: once AAA's 3-day RSI has been below 25 for
1 day, hold BBB for the next day, otherwise hold cash. A *factor* is one plus a return.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
