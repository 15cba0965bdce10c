"""Operators that turn web pages and documents into training data for language models.

All operators follow the same conventions. Null text is treated as empty. An operator that adds columns returns one row
per input row, including duplicates, overwrites existing columns of the same name, and preserves the rest.
Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed. Referencing a module in a closure also
# serializes everything it imports, so task code imports individual names from modules that depend on the core package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
