"""Operators that turn a table of documents into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a `text`, and share these conventions:

* Other columns are ignored, regardless of their names.
* Null text is treated as an empty string. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Operators that process each text independently return one row per input row, including duplicate
  rows and null ids. Cross-document operators need a unique key, so they read their input through
  `corpus.deduplicate_by_id`, which drops rows with a null id and keeps one row per id.
* Ties are broken by id or by content, so results do not depend on row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
