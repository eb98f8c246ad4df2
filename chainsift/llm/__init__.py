"""Text corpus preparation for language models: scoring, filtering, mixing and encoding.

Operators take documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, every row gets its own result even if its ID is null or
duplicated, extra columns are ignored regardless of name, and empty input produces empty output.
Texts are never truncated.

Executor-side code is pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
