"""Invoice reconciliation on Spark.

Cleans a utility-invoice feed, extracts invoice cards from saved portal
pages, matches the two by generator, unit and billing month, classifies
each invoice, builds outbound messages, keeps a processing ledger and daily
run records, and reports on them, all as DataFrame and Structured Streaming
jobs.
"""
