"""cartoflux: map, region-density, synthetic-data and boosted-tree jobs on Spark.

Every job is a function that takes DataFrames (or a table folder) and returns a
DataFrame; Spark plans and runs all the heavy work.  Subpackages:

* ``sources``   - schema-checked scans, LibSVM parsing, shapefile ingest, generators
* ``functions`` - Column builders: tag rules, seeded random draws, clocks, projection
* ``operators`` - DataFrame operators: extraction, point-in-region, ranking, metrics
* ``ml``        - boosted-tree fitting, grid search and scoring
* ``sinks``     - GeoJSON and partitioned writers, bounded previews
* ``plans``     - the end-to-end jobs built from the pieces above
* ``streaming`` - incremental versions of the map jobs
"""

__version__ = "0.1.0"
