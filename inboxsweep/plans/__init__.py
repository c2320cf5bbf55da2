"""Runnable jobs.  Each takes ``(spark, data_dir)``, reads the stored tables it
needs from ``data_dir`` and returns the result DataFrame; writing steps take
an explicit output folder."""
