"""motionlens: segmentation and anomaly analytics for multi-channel motion-sensor readings on Spark.

Readings from four three-axis sensors (ankle accelerometer and gyroscope, wrist accelerometer and
gyroscope) are validated, typed and deduplicated, profiled, clipped to interquartile fences,
extended with per-sensor magnitudes and scaled; clustering models are fitted and compared, and
readings are scored for anomalies with distance, isolation-forest and local-outlier-factor
detectors. Every step is a DataFrame transformation planned by Catalyst; Python runs inside tasks
only for the two detectors that Spark has no operator for.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (Arrow batch functions of the detectors) are
# shipped by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schema"]
