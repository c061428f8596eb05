"""Tillwatch: forecast two-hour payment volume and raise alarms on values outside the band."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
