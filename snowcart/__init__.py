"""snowcart: a PySpark library that turns flat retail sale lines into a snowflake
warehouse (15 dimensions and a sale fact), computes six report marts from it,
answers the business questions those marts exist for, publishes them to a
sorted report store and a keyed lookup store, and checks the result.

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work spreads over a cluster: lookups are joins, first-row rules are
partially aggregated minima, gapless keys and ranks are range-partitioned
numberings, and every intermediate table is written to shared storage.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
