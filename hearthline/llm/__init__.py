"""Operators that turn crawled documents into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and
returns one row per input row. All operators handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Texts are never truncated.
- Ids may be null or duplicated. Rows with the same id and text get the same result.
- Extra columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
