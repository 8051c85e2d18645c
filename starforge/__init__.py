"""starforge: a dimensional warehouse on Spark.

Delivered tables become bronze copies, typed and deduplicated silver tables,
dimensions with dense surrogate keys, type 2 history and a sales fact that
points at the version valid on each sale's date; reports run over the
denormalised star view. Everything is expressed with DataFrame operations so
Catalyst plans it and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
