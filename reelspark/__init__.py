"""reelspark: Spark-native jobs for movie-rating data and recommendations.

The package loads and joins user, catalogue and rating tables, builds
reproducible evaluation splits, trains and applies matrix-factorisation
models, produces per-user and item-to-item recommendations fused by
reciprocal rank, and ingests JSON topic records as checkpointed streams.

Layout:

* ``functions`` - column expressions (genre folding, dates, JSON decoding,
  vector dot products).
* ``operators`` - DataFrame-to-DataFrame building blocks (joins, statistics,
  validation, ordering, splits, factor-model scoring and top-k, rank fusion).
* ``sources`` - readers and writers for delimited files, JSON records and
  message topics.
* ``plans`` - end-to-end jobs composed from the operators, each taking a
  folder of input tables.
* ``streaming`` - Structured Streaming sources, decoders and sinks.
"""

__version__ = "0.1.0"
