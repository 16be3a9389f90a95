"""Text preprocessing operators for LLM training. Nothing else in Obole depends on them.

Operators that add columns preserve all input rows and other columns, and overwrite any input
column with the same name as an added one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Obole installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
