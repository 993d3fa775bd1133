"""DataFrame -> DataFrame building blocks.

* ``staging``   - first-delivered films, vote sums and means, insert-if-absent merges.
* ``catalog``   - title/year split, genre explosion, the catalog and its stored order.
* ``numbering`` - skew-tolerant global and per-group row numbering.
* ``search``    - filters, best-N per genre, genre blocks, report text.
* ``stats``     - vote and catalog statistics.
* ``quality``   - films and votes that the catalog drops, duplicate deliveries.
* ``history``   - catalogs as of past dates, change reports, incremental upserts.
* ``requests``  - answering and validating logged search requests in bulk.
* ``graph``     - connected clusters of the co-voting graph.
* ``model``     - bias baseline, vote prediction and recommendations.
* ``approx``    - small-memory estimates (distinct counts, medians, heavy hitters).
* ``joins``     - broadcast decisions from measured table sizes.
"""
