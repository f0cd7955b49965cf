"""Named jobs.  Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write
(models, tables, images, stream checkpoints) write under the session's work
root (see :mod:`pulsekit.config`)."""
