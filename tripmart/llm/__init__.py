"""Prepare text for training language models: clean, deduplicate, decontaminate, tokenize, shard and archive it.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases alike:

* Null text is treated as empty, and invalid UTF-8 bytes become replacement characters. Texts are never truncated.
* Documents are ordered by ``doc_id``, nulls last. Ties are broken by a hash of the text.
* Rows with equal id and text are the same document. They are not duplicates of each other, and each gets its result.
* Other columns may have any name. Reports drop them, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
