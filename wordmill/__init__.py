"""wordmill: Spark-native text mining for crawled news.

The package turns a crawl table into tagged tokens, term counts, TF-IDF
scores, term-trend time series, word-vector neighbourhoods, clusters,
topic models and recommendations.  Every operator is a function from
DataFrames to DataFrames; nothing collects data-sized results.

Layout:

* ``sources``   -- declared schemas, table scans, file and JDBC I/O, points store
* ``functions`` -- column-level helpers (tokenising, hashing, vector math)
* ``operators`` -- reusable DataFrame operators grouped by domain
* ``plans``     -- end-to-end jobs that bind operators to a folder of tables
* ``streaming`` -- Structured Streaming jobs (ingestion, streaming counts)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
