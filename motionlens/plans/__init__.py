"""Jobs of the analysis. Each public function takes a SparkSession and the folder holding the landed
tables (`<folder>/<table>.parquet`) and returns a DataFrame; whole jobs also write their stage tables
and artifacts into a fresh run folder below `spark.checkpoint.dir`."""
