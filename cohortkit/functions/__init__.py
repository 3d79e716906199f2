"""Column expressions and schema helpers. Nothing here triggers a Spark job."""
