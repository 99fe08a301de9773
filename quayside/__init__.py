"""quayside: load CSV objects from a landing bucket into keyed raw and keyless
staging tables with Spark.

The package is a set of DataFrame operators (sources, column operators,
constraints, sinks) and the pipelines built from them. Every operator is
declared with the DataFrame API so Catalyst plans it; nothing row-at-a-time
runs in Python.
"""

__all__ = ["schemas"]
