"""Jobs of ``(spark, base_dir)`` that read the project tables, compose operators and return (or
write and read back) their result."""
