"""Trip duration analytics on Spark: validate, featurize, train, serve and monitor."""

__version__ = "0.1.0"
