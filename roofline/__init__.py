"""Building-height estimation and evaluation on Spark DataFrames.

The package turns landed tables (neighbourhood register, outlines, map sheets,
building footprints and elevation rasters stored one grid line per row) into
per-building height estimates and their evaluation against measured heights.

Layout:

* ``sources``   readers and writers of the landed tables and job outputs
* ``functions`` Column expressions (geometry, raster cells, classes, colours)
  and the small per-row polygon kernel used inside ``mapInPandas``
* ``operators`` DataFrame -> DataFrame building blocks (selection, sheet
  matching, raster fill, height raster, clipping, zonal statistics, evaluation)
* ``plans``     whole jobs and named queries that read a table folder
* ``streaming`` the heights job driven by a stream of manifest appends
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
