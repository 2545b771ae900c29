"""Text preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Document operators require the columns ``doc_id`` and ``text``. They return one row per input row, including
duplicate rows and null ids, and pass all other columns through. An output column overwrites any input column
of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
