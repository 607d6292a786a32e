"""tarmac: Spark jobs for flight records and an order-event feed.

Batch jobs rank carriers by departure delay, find the busiest destination of
each month, profile and reconcile raw landing files; streaming jobs decode an
order feed, keep watermarked per-minute statistics, a durable running top-k,
an upserted order-state table and a per-minute archive of raw messages.

Every job is a function from DataFrames (or paths) to DataFrames, built from
Spark SQL expressions so that Catalyst plans, prunes and parallelises it.
"""

__version__ = "0.1.0"
