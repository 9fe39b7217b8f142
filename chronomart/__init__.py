"""chronomart: history-aware retail warehouse jobs on Spark.

The package conforms records from two retail systems, keeps Type 2 history of
customers and products, converts BRL revenue to USD with as-of exchange rates,
and joins every sale to the customer and product versions that held when it
happened.  Everything is expressed with DataFrame operations so that Catalyst
plans it and the work scales with the cluster.

Sub-packages:

* ``functions``  column builders (keys, labels, money, calendar parts)
* ``sources``    declared raw schemas, validated reads, CSV loads, table edits
* ``operators``  generic relational building blocks (latest row per key,
                 as-of lookup, point-in-time join, SCD2 merge, data checks)
* ``plans``      the retail warehouse composed from those blocks
* ``streaming``  Structured Streaming ingest and the recurring refresh
"""

from chronomart.session import configure, work_dir

__all__ = ["configure", "work_dir"]
