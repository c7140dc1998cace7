"""Jobs over whole tables.  Each public job takes ``(spark, folder)`` and returns a DataFrame."""
