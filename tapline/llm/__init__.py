"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- They select only the columns they need, so extra input columns never cause name collisions.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to the shared checkpoint directory to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
