"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row produces its own result, including duplicates and rows with a null ID.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
