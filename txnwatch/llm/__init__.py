"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents or web pages;
`queries` applies them to the tables of a folder.  Nothing else in the
package depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so executors need
# numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
