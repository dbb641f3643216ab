"""Operators that turn a crawled text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* a word is a maximal run of characters other than space and U+0009 to U+000D;
* null text is treated as empty, and text is never truncated;
* every row is a separate document, even if its ID is null or it duplicates another row;
* other columns are passed through, unless overwritten by an output column of the same name;
* empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
