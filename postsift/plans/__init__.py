"""Jobs over stored tables: each function takes ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per table
(``posts_labelled.parquet``, ``posts_live.parquet``, ``feed_lines.parquet``,
``tracked_terms.parquet``). Each job returns a lazy DataFrame, except where it
must run a stream or train a model first.
"""
