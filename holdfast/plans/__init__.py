"""End-to-end jobs that read a data directory and produce a result.

Every job is a function ``job(spark, data_dir, *, ...)`` that returns a DataFrame. Common keyword arguments:

``settings``
    Run dates and business rules; see ``holdfast.settings``.
``store``
    The output directory. Defaults to a new directory in the cluster's shared storage.
``as_of``
    A snapshot date. It can only move the snapshot earlier than the limit set by the check-in log, the current
    date and the configured cap.
"""
