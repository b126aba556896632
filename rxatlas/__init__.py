"""rxatlas: county-level prescribing and overdose analytics on Spark.

Subpackages:

* ``functions``: column expressions (exact rates and rounding, geometry, colours, captions).
* ``operators``: reusable DataFrame steps (ranking, totals, serial ids, statistics).
* ``sources``: reading and writing (tables, CSV, shapefiles, JDBC, GeoJSON).
* ``plans``: the analyses, each a lazy DataFrame over a :class:`rxatlas.tables.Tables` bundle.
* ``streaming``: incremental versions of the analyses over arriving rows.
* ``jobs``: one entry point per analysis taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
