"""somnus: sleep-study recordings to labelled epoch features, as Spark jobs.

The package turns overnight polysomnography recordings (raw EDF files or the
nested 1 Hz recordings an ingest step writes) into one row of channel
statistics per clean 30-second epoch.  Every step is a lazy DataFrame
transformation, so a whole study is one distributed job.

Layout:

* ``functions``  column expressions (ids, label arrays, rounding rules)
* ``sources``    readers and writers: EDF catalogs and decoding, recordings
* ``operators``  DataFrame -> DataFrame steps (validation, labels, epochs,
                 features, annotations, quality reports, classifier)
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the feature and ingest jobs
"""

from somnus.schema import CHANNELS, FEATURE_COLUMNS, RECORDING_SCHEMA

__all__ = ["CHANNELS", "FEATURE_COLUMNS", "RECORDING_SCHEMA"]
