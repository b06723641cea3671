"""Published jobs: one function per job, each taking ``(spark, store_dir)``."""
