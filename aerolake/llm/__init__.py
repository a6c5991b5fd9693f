"""Text preprocessing operators for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Both may contain
duplicates and nulls. Operators that return their input columns overwrite any that share a name with an
output column and pass all others through unchanged. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
