"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. The rest of the
library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
