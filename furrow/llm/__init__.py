"""Operators that turn web text into training data: filtering, deduplication, scoring, tokenization and packing.

Input documents have `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and words are delimited by ASCII whitespace;
- each input row gets its own result, even when rows or ids are duplicated or null;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result with the usual schema.

Executor-side code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
