"""flowlens: road-traffic and web-clickstream analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``    -- readers and writers at the edges (Parquet tables, text, JDBC, snapshots).
* ``functions``  -- column expressions built from Spark's own functions (time keys,
                    address numbers, row keys, banding, ratios).
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, sampling, row indexes,
                    top-n, salted aggregation, wide-column cell tables).
* ``plans``      -- the analytics jobs themselves; each ``(spark, data_dir)`` function reads
                    the tables it needs and returns its result DataFrame.
* ``streaming``  -- Structured Streaming jobs over the passage message feed.
"""

__version__ = "0.1.0"
