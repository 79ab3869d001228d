"""Named jobs over the input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the inputs as
``activity.parquet``, ``readings.parquet``, ``legend.parquet`` and
``grid.parquet``, and returns a DataFrame. Side outputs go under the session's
work folder (see ``gridpulse.session.work_dir``).
"""
