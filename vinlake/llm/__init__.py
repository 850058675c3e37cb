"""Operations for preparing training text: filters, deduplication, scoring,
tokenisation and packing.  Nothing outside this subpackage imports it."""

from pyspark import cloudpickle

import vinlake

# Functions that run on executors travel with the job: the library need not be installed there.
cloudpickle.register_pickle_by_value(vinlake)
