"""Operations that prepare text and vectors for training language models.

The functions that run inside tasks travel with the job by value, so executors
need only Python with numpy and pyarrow, not a copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
