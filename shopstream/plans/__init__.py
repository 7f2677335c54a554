"""Query plans: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``.
"""
