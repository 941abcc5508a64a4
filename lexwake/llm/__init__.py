"""Operators that turn raw documents into training data for language models.

Nothing else in ``lexwake`` depends on this package. Its functions are pickled by value with the
tasks that use them, so the executors need only the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
