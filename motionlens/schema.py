"""Column names shared by every stage."""

from __future__ import annotations

# The twelve sensor channels, in canonical order: ankle accelerometer (al), ankle gyroscope (gl),
# wrist accelerometer (ar) and wrist gyroscope (gr), three axes each.
SENSORS = ["al", "gl", "ar", "gr"]
AXES = ["x", "y", "z"]
CHANNELS = [f"{s}_{a}" for s in SENSORS for a in AXES]

# One three-axis magnitude per sensor.
MAGNITUDES = [f"{s}_mag" for s in SENSORS]
SENSOR_AXES = {f"{s}_mag": [f"{s}_{a}" for a in AXES] for s in SENSORS}

# Model features: the twelve channels, then the four magnitudes.
FEATURES = CHANNELS + MAGNITUDES

ROW_ID = "row_id"
LABEL = "activity"
SUBJECT = "subject"
CLUSTER = "cluster"
SCALED = "scaled"

# Columns a reading must carry to be kept.
REQUIRED = CHANNELS + [LABEL, SUBJECT]

# Names of the source tables.
CURRENT_TABLE = "sensor_readings"
LEGACY_TABLE = "legacy_readings"
