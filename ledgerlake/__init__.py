"""ledgerlake: a Spark-native card-transaction lake.

Daily CSV deliveries of card transactions, account snapshots and a code list
are landed in an audited, write-once bronze layer, refined into typed silver
tables (signed transactions, a versioned account history, the code list) and
published as gold reports (daily summary, weekly account summary with
point-in-time balances), with data-quality checks, backfills, incremental and
streaming loads.  Everything is expressed with DataFrames so Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"
