"""Jobs over a warehouse folder of Parquet tables: each takes (spark, tables, ...)
and returns a DataFrame.  Their reference SQL lives in ``sql/``."""
