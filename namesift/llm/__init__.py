"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`; pages are rows with an integer
`page_id`, a `url` and `html`. Other columns may have any name. An operator that adds a column
replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
