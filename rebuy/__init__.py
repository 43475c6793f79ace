"""rebuy: repeat-purchase propensity analytics on Apache Spark.

The package turns transaction history and monthly address snapshots into
point-in-time customer features, cleans and profiles them, selects features,
trains and tunes classifiers (including distributed extremely randomized
trees) and scores each customer's probability of buying again within 90 days,
with decile segments, out-of-time validation and density clustering.

Every operator is a ``DataFrame -> DataFrame`` function or a ``pyspark.ml``
style estimator; nothing row-sized is collected to the driver.

Layout:

* ``rebuy.sources``    reading source tables and user SQL, writing sinks
* ``rebuy.functions``  column expressions: period keys, flag decoding, deciles, cleaning
* ``rebuy.operators``  relational building blocks: features, scoring, evaluation,
  profiling, selection, sampling, learners, clustering
* ``rebuy.plans``      end-to-end jobs that read a folder of source tables
* ``rebuy.streaming``  Structured Streaming versions of the incremental jobs
"""

from rebuy.constants import DECILE_EDGES, MODEL_FEATURES

__all__ = ["DECILE_EDGES", "MODEL_FEATURES"]
