"""Spark-native analytics for planet-discovery records.

The package turns raw discovery messages, bulk CSV files and stored run
snapshots into validated records, habitability and colonisation scores,
summaries, correlations, outliers, clusters and trained classifiers.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch jobs and Structured Streaming.

Layout:

* ``habitat.sources``   readers for the stored tables, message envelopes and CSV text
* ``habitat.functions`` column-level building blocks (rules, JSON fields, text)
* ``habitat.operators`` the relational work: scoring, ingest, summaries, statistics,
  ranking, profiles, clustering and models
* ``habitat.sinks``     writers for snapshots, manifests, catalog tables and reports
* ``habitat.streaming`` continuous versions of the classifier, windows and feed summary
* ``habitat.plans``     end-to-end jobs and one callable per published query
"""

__version__ = "0.1.0"
