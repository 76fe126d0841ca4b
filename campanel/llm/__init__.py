"""Text corpus preprocessing for language model training.

Operators take a DataFrame with the columns `doc_id` and `text`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- IDs are only passed through, so they may be null or duplicated, and each input row produces its own result;
- other columns are ignored or passed through regardless of name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
