"""A transparent distance-only duration estimate.

10 minutes plus 1.5 minutes per planar kilometre.  It needs no training, so
monitoring views built on it are exactly reproducible; the live jobs use the
trained forest instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance_baseline(distance: Column | str = "distance") -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.lit(10.0) + F.lit(1.5) * d
