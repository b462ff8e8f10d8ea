"""Composite jobs: the medallion refresh and the runnable (spark, tables_dir) jobs."""
