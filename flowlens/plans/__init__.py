"""Analytics jobs. Each public ``(spark, data_dir)`` function reads the tables it needs from
``data_dir`` and returns its result DataFrame."""
