"""End-to-end jobs.  Each ``*_job`` function takes ``(spark, tables_dir)``,
reads the study tables it needs from that folder and returns a DataFrame."""
