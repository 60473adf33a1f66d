"""Text preprocessing for LLM training: filtering, deduplication, privacy, formatting and tokenization.

Nothing else in starmart depends on this package. All operators ignore columns they do not reference.
Operators that pass input columns through overwrite any whose names collide with the columns they add.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
