"""Load, model and analyse short-stay rental listings on Apache Spark."""
