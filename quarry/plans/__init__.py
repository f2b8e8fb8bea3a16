"""Ready-made jobs over the document collections.

Every job takes ``(spark, base_dir)``, reads its input tables from Parquet
files named ``<table>.parquet`` under `base_dir`, and returns a DataFrame.
Jobs that write tables put them under a fresh folder inside the session's
shared checkpoint folder and return the table read back.
"""
