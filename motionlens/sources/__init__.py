"""Sources and sinks: landed tables, legacy exports, CSV, stage tables, JSON artifacts, model tables."""
