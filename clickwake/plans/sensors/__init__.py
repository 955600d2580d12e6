"""Room temperature sensor pipelines."""
