"""Taxi trip analytics on Apache Spark.

Monthly trip files flow through bronze (raw rows plus a load time), silver (cleansed
and zone-enriched trips, a type-2 zone dimension) and gold (daily summaries), with a
partitioned JSON export, maintenance jobs (purge, reload, month replacement) and
reports. Every step is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
