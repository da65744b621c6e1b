"""Ready-made jobs over the film-credit, player-panel and game tables.

Each query function takes ``(spark, source_dir)``: the folder holding the
raw Parquet tables.  Jobs that store tables write them under the session's
``spark.checkpoint.dir`` (see ``strata.session.store_root``).
"""
