"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and long text is never truncated.
* When documents are ranked, the smallest id comes first. Null ids sort last, and a text hash breaks ties.
* Rows with the same id and text are one document. Reports list every row; deduplicating filters keep one.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Filters pass them through unchanged, reports omit them, and
  operators that add columns overwrite existing ones with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
