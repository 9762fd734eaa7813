"""aquifer: fleet-scale processing of late-arriving hourly water-meter readings on Spark.

Supplier responses land as rows holding a day-chunk of hourly lines, re-sent every hourly
poll while the newest hours are still estimates. The library turns them into timestamped
readings, publishes each meter's finalised hours once and in order behind a per-meter
high-water mark, prices them against the tariff in effect, shapes them into labelled time
series and reports consumption, gaps and collector health across the fleet.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions;
``aquifer.jobs`` wires them to the landed tables in a folder.
"""

__version__ = "0.1.0"
