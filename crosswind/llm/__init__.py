"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and sharding.

Every operator takes and returns DataFrames. Documents have a bigint ``doc_id`` and a string ``text``. Columns added
by an operator overwrite input columns of the same name; all other input columns pass through unchanged.
Invalid UTF-8 bytes in a text are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
