"""Jobs of the payments warehouse.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the
warehouse's input tables from ``data_dir`` (one Parquet table per name), runs
its loads and transforms, and returns its result lazily. Jobs that write
tables use a fresh database namespace and a fresh folder under the session's
checkpoint folder, so runs never disturb one another.
"""
