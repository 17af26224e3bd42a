"""wearcast: predictive-maintenance feature, training and scoring jobs on Apache Spark.

The library turns raw fleet data (hourly sensor readings, error logs, component
replacements, failures and a machine dimension) into model-ready tables, trains and
evaluates failure classifiers with boosted trees, and scores new data in batch or with
Structured Streaming. Every function is a DataFrame transformation; nothing is
collected to the driver except vocabularies, cutoffs and other bounded scalars.
"""

from wearcast.spec import FleetSpec, DEFAULT_SPEC

__all__ = ["FleetSpec", "DEFAULT_SPEC"]
