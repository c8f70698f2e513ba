"""tallyhouse: a retail lakehouse built on Spark DataFrames.

Landing feeds (web orders, store bills, warehouse movements, carrier
shipments) flow through bronze (parsed event time, date parts), silver
(typed, conformed, one row per business key) and gold (a star schema with a
Type 2 customer dimension) into reports.  Every transform is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain; only the
modules in ``sources`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
