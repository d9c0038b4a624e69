"""labelwise: the data work around a support-ticket text classifier, on Spark.

The package turns curated examples, prediction logs and human corrections into
versioned, weighted training sets; builds TF-IDF features and trains and applies
logistic regression with MLlib; evaluates models by class and by slice; and
monitors endpoint traffic for input quality and drift, in batch or with
Structured Streaming.

Layout:

- ``functions``: column expressions (text, JSON payloads, time, hashing, stats).
- ``sources``: readers and writers (CSV, JSON lines, snapshots, raw zone, reports).
- ``operators``: DataFrame-to-DataFrame steps (feedback, splits, capture parsing,
  metrics, drift, registry, features and models).
- ``plans``: jobs over a warehouse folder of Parquet tables, one per report.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
