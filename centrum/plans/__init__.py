"""The named jobs.  Each is a function ``(spark, tables_dir, ...)`` returning a
DataFrame; optional arguments choose the model, generation or output folder."""
