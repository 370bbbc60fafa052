"""Composed jobs.  ``meterbill.plans.context.Context`` holds the derived
frames one run shares; the other modules are the jobs and their standard
entry points taking ``(spark, path)``."""
