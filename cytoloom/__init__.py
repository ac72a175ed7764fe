"""Load, validate and analyse clinical-trial cell counts on Apache Spark."""

import sys

from pyspark import cloudpickle

from cytoloom.cohort import STUDY_COHORT, Cohort
from cytoloom.schema import POPULATIONS
from cytoloom.sources.store import Store
from cytoloom.study import Study

__all__ = ["POPULATIONS", "STUDY_COHORT", "Cohort", "Store", "Study"]

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
