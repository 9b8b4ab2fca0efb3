"""Operators that prepare a text corpus for language-model training."""

import sys

from pyspark import cloudpickle

# Functions travel to tasks with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
