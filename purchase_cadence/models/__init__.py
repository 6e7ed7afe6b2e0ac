"""Purchase cadence models. Each is fitted on aggregates that Spark computes from the full dataset."""
