"""Jobs: each reads the tables it needs from a folder of Parquet tables and
returns the result DataFrame (jobs that write also return what they wrote,
read back). Every job takes ``(spark, folder)`` so it can be scheduled and
timed uniformly; the operator functions they call take DataFrames."""
