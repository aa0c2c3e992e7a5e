"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

The rest of the library never imports this package. Its operators share a few conventions. A documents table
has the columns `doc_id` and `text`. Operators that add columns overwrite input columns of the same name, and
all others ignore extra columns. Empty input produces empty output. Texts are never truncated, and an input
may be scanned more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
