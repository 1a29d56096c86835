"""Property-listings analytics on Spark.

Turns stored listing pages and landed listing files into typed rent and sale
tables, assigns each listing to a district with ordered keyword rules, keeps
the residential, complete and plausibly priced cohort, and publishes price and
volume summaries by district, property type and bedroom count.

Every step is a ``DataFrame -> DataFrame`` function; only sinks and the
pipelines in :mod:`estatelens.plans` run actions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
