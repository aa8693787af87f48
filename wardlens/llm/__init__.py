"""Text preprocessing for language model training: extraction, filtering, deduplication and mixing.

Nothing else in the library imports this package. Documents are rows with an integer ``doc_id`` and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
