"""Jobs over the standard tables.

Every public job takes ``(spark, table_dir)``: ``table_dir`` is a folder holding one Parquet file
per table (``search_log.parquet``, ``cells.parquet``, ...).  Each job reads whole tables and
returns a DataFrame; jobs whose purpose is a write also perform it and return what they wrote.
"""
