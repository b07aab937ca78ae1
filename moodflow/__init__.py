"""moodflow: text classification and clustering of short posts on Spark.

The library turns labelled text (crawled posts, or JSON envelope lines from a
live feed) into term features, trains and scores classifiers and clusterers with
Spark ML or with distributed operators of its own, and keeps per-batch metrics,
models and online-learner state in tables so that stream jobs can restart.

Subpackages:

* ``sources``    -- readers with declared schemas and the decoders that clean input
* ``functions``  -- column expressions: tokens, lengths, hashes, label classes
* ``operators``  -- splits, vocabularies, feature pipelines, metrics, learners
* ``streaming``  -- Structured Streaming jobs built on the same operators
* ``plans``      -- one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
