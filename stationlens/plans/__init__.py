"""Jobs. Each ``*_from_tables(spark, base_dir)`` reads the raw tables below
``base_dir`` and returns a lazy DataFrame; the functions they call take and
return DataFrames so they can be reused on any source."""
