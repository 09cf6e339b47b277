"""venuelens: venue and arcade analytics on Apache Spark.

The package turns point-of-sale lines, bank settlement feeds, arcade machine
logs and card-leak sheets into the reports a venue operator reads: sales by
ticket type and channel, daily reconciliation of takings against bank
settlements, and machine payout rates with an inspection watchlist.

Every report is a lazy DataFrame transformation; nothing is collected to the
driver, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
