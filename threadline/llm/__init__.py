"""Operators for preparing language-model training data from large text, page and vector tables.

Each module holds one operator with its own interface; `queries` applies them
to the tables of a data folder. Functions that run on executors travel with
their code, so workers need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
