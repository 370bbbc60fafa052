"""Usage metering, billing and collections on Spark.

Every job is a DataFrame → DataFrame transformation over whole tables.  Side
effects (invoices to post, debits to charge, services to suspend, objects to
delete) are returned as rows of action tables and written by the sinks in
``meterbill.sources.sinks``; nothing here calls a remote system.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
