"""The queries of the library, each a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` is a folder holding the source system's tables as ``<table>.parquet``.
Modules group the queries by subject; SQL constants beside a query state its result in
plain SQL over the same tables and serve as its test.
"""
