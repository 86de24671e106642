"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``. Nothing
else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
