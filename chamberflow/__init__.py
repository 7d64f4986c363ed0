"""chamberflow: gas-chamber time series turned into measurement sessions, on Spark.

The library finds the periods in which each chamber was closed (non-zero status),
cuts the readings of a padded window around each period, summarises every cut and
exports per-session, per-chamber and summary datasets. Everything is expressed as
DataFrame transformations so that Catalyst plans it and the work spreads over a
cluster; no step gathers a whole table, chamber or session in one place.
"""

__version__ = "0.1.0"
