"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

The operators take and return DataFrames; :mod:`watchledger.llm.queries` applies each to a
directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
