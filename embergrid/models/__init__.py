"""Models fitted to the readings, using MLlib or aggregations with a map-side combine."""
