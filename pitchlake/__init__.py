"""Pitch-level baseball analytics on Apache Spark.

Game feeds land as JSON documents; they are taken into a bronze table,
flattened into one typed row per pitch (silver), labelled with a rule-based
run value, used to train gradient-boosted run-value models with MLlib, scored
in batch, and monitored with daily profile, quality and drift tables.

Every job is a DataFrame or Structured Streaming plan; Python runs only in
the two vectorised helpers that need it (pandas-UDF scoring of foreign model
objects and tree-explanation batches).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
