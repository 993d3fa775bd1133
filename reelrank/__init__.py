"""reelrank: rank rated, multi-category catalogs (such as films) on Spark.

The package turns raw deliveries of items and votes into a cleaned per-category
catalog and answers "best N per category" searches filtered by title pattern,
year range and category list.  Every step is a lazy DataFrame transformation,
so Catalyst plans the scans, shuffles and joins.

Subpackages:

* ``functions``  - Column expressions (title/year split, rounding, CSV fields, UTC dates).
* ``sources``    - Readers for the delivered tables, CSV lines, zip archives; table sinks.
* ``operators``  - DataFrame -> DataFrame building blocks (staging, catalog, search, stats).
* ``plans``      - Whole jobs taking ``(spark, base_dir)``: refreshes, reports, analyses.
* ``streaming``  - Structured Streaming versions of the vote and catalog jobs.
"""

__version__ = "0.1.0"
