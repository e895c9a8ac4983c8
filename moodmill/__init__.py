"""moodmill: sentiment analytics for short social posts on Apache Spark.

The package is a library of DataFrame operators shared by batch jobs and
Structured Streaming queries:

* ``sources``   -- readers and writers for corpora, landed status lines,
  streaming sessions, city lists and fitted models.
* ``functions`` -- ``Column -> Column`` helpers: time parsing, label
  encodings, tokenising patterns, stop words, hashing, Porter stemming.
* ``operators`` -- ``DataFrame -> DataFrame`` steps: status normalisation,
  post merging, filters, sampling, text features, naive Bayes, model
  recipes, evaluation metrics, dashboard reports and topic models.
* ``streaming`` -- long-running ingest, classification and summary queries.
* ``plans``     -- named jobs ``(spark, data_dir) -> DataFrame`` that wire the
  operators to a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
