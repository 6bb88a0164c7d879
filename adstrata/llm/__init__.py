"""Text preparation for language model training: search, filtering, deduplication, mixing and packing."""

from pyspark import cloudpickle

import adstrata

# Pickle the package by value so that task code ships with the job and executors don't need it installed.
cloudpickle.register_pickle_by_value(adstrata)
