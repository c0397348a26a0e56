"""Text and vector preprocessing for language model training. No other subpackage depends on this.

Every operator processes texts without truncation and returns an empty result for empty input.
Unrelated columns are passed through or ignored, regardless of their names. Most operators scan
their input more than once, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
