"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored tables as ``<table>.parquet``.
"""
