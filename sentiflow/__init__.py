"""sentiflow: sentiment classification of short social posts on Apache Spark.

The library cleans labelled post corpora into token lists, trains and compares
multinomial Naive Bayes and logistic regression classifiers on hashed term
counts, validates and scores a JSON post feed in batch or with Structured
Streaming, and stores, merges and compacts the scored results.

Subpackages:

* ``functions``  -- ``Column -> Column`` building blocks (text cleaning,
  stemming, feature hashing, framing) that work for batch and streaming alike.
* ``sources``    -- declared schemas and readers for CSV corpora, JSON feeds,
  batch text folders and document stores, batch and streaming.
* ``sinks``      -- writers for CSV, prepared tables, per-batch text folders,
  document stores and merged outputs.
* ``operators``  -- ``DataFrame -> DataFrame`` transformations: corpus
  profiling, feed validation, model training and scoring, documents, batches.
* ``streaming``  -- Structured Streaming jobs (capture, scoring, running
  counts, de-duplication, fallback delivery).
* ``plans``      -- ready-made jobs of ``(spark, tables_dir)`` that read the
  named input tables and return their result as a DataFrame.
"""

__version__ = "0.1.0"
