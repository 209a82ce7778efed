"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet datasets named ``<table>.parquet``:
``log_lines``, ``log_files``, ``fleet_manifest``, ``duty_readings``, ``load_scores``,
``upload_files``, ``upload_lines`` and ``stored_vehicle_data``.
"""
