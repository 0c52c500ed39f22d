"""termweave: TF-IDF indexing and keyword search as Spark DataFrame jobs.

The package turns a corpus (a drop folder's manifest and lines, a folder of
text files, or any table of documents) into word counts, log-scaled term
frequencies and a TF-IDF index, and answers keyword queries against it.

Layout:

* ``functions``  column expressions: tokenizer, query splitter, weights, number parsing.
* ``sources``    readers and writers: manifest snapshots, text folders, text exports.
* ``operators``  DataFrame -> DataFrame building blocks (index, search, ranking, ...).
* ``plans``      end-to-end jobs that read tables from a folder and write outputs.
* ``streaming``  Structured Streaming jobs that keep counts, indexes and answers current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
