"""voxcell: per-cell processing of 3D microscopy images as Spark DataFrames.

Images are tables of voxels. Selecting a cell is a join, measuring it is an
aggregate and projecting it is a grouped maximum; only interpolation,
filters and file encoders run as Arrow-batched Python inside tasks.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped pandas kernels are defined in this package. Pickling its functions
# by value ships their code with each task, so executors need no copy of the
# package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
