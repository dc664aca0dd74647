"""Ready-made jobs of (spark, tables_dir) that return their result as a DataFrame."""
