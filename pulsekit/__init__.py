"""pulsekit: Spark DataFrame jobs for an ECG (electrocardiogram) cohort.

The library labels recordings, summarises the cohort, trains and applies a
heart-failure risk model, validates and scores scoring requests in batch or as
a stream, and turns an archive of multi-lead waveform files into decoded
tables and 12-panel images.

Layout:

* ``pulsekit.functions``  -- Column expressions (hash draws, code lists, texts).
* ``pulsekit.sources``    -- readers and writers for the raw tables.
* ``pulsekit.operators``  -- DataFrame -> DataFrame building blocks.
* ``pulsekit.plans``      -- named jobs taking ``(spark, data_dir)``.
* ``pulsekit.streaming``  -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
