"""Operators that prepare text for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a
folder. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, which
# therefore need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
