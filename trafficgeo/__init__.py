"""Road-traffic, emission and map analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – readers and writers for simulator output, bridge GeoJSON and map tables.
* ``functions`` – column expressions: planar geometry, projections, hexagon grid, WKT text.
* ``operators`` – DataFrame-in, DataFrame-out building blocks (aggregations, spatial joins,
  map assembly, data quality, keyed merges).
* ``plans``     – end-to-end analyses that read a folder of tables and return one DataFrame.
* ``streaming`` – Structured Streaming versions of ingest, totals, windows and merges.
"""

__version__ = "0.1.0"
