"""Reading and writing tables: Parquet by name, CSV typed by header, and the
keyed label table that merges batches of fraud reports."""
