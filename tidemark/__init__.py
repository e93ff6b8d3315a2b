"""tidemark: vessel-track and image-collection analytics as Spark DataFrame operators.

Two families of operators, each a plain ``DataFrame -> DataFrame`` function that chains
with ``DataFrame.transform``:

* track analytics (:mod:`tidemark.operators.reports`, :mod:`tidemark.operators.tracks`):
  clean AIS position reports, pair each fix with its predecessor, measure legs on the
  WGS-84 ellipsoid, discount impossible jumps and rank vessels by distance travelled;
* image-collection analytics (:mod:`tidemark.operators.images`,
  :mod:`tidemark.operators.keypoints`): decode a folder of PNG files, compute
  histograms and median thresholds, blur, add reproducible pepper noise and detect
  FAST keypoints, one row per image, with no shuffle.

End-to-end jobs that read the stored tables live in :mod:`tidemark.plans`, streaming
variants in :mod:`tidemark.streaming`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's code with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
