"""covisit: "readers of this also read" similarity on Spark.

From ``(document, reader)`` view events the package scores every pair of
documents by how much their audiences overlap (Jaccard: common readers over
readers of either), keeps those scores current as new views arrive, and
serves the most similar pairs and each document's nearest neighbours.

Everything is expressed with Spark DataFrames and Structured Streaming:

* :mod:`covisit.functions` – column expressions (message codec, scores).
* :mod:`covisit.sources` – typed readers and writers for the tables and the
  view topic (Kafka or a message folder).
* :mod:`covisit.operators` – DataFrame-to-DataFrame building blocks
  (edges, co-visit join, pair counts, ranking, history, topic audits,
  sketches).
* :mod:`covisit.plans` – complete batch jobs over a folder of tables.
* :mod:`covisit.streaming` – ``foreachBatch`` jobs with snapshot state that
  survive retries and restarts.
"""

__version__ = "0.1.0"
