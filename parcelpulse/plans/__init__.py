"""Jobs and query plans: batch jobs that write tables, the landing and merge steps, and
every report as a function of (spark, data_dir)."""
