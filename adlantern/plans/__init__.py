"""Ready-to-run jobs and analyses over a folder of tables.

Each public function takes ``(spark, base)``, where ``base`` is a folder
holding ``ad_events``, ``ad_impressions`` and ``feed_lines`` as Parquet, and
returns a DataFrame. Jobs that write files put them under the session's
shared folder (``spark.checkpoint.dir``) in a fresh run folder.
"""
