"""Market analytics on Spark: compute features, signals and risk metrics from prices and headlines."""

__version__ = "0.1.0"
