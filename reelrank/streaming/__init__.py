"""Structured Streaming versions of the vote, catalog, search and ingest jobs.

* ``sinks``   - file stream sources, per-batch idempotent sinks, latest-row reads.
* ``votes``   - vote sums and means, daily counts, de-duplication, latest votes, weekly leaders.
* ``catalog`` - the catalog and its top lists kept current; streamed search requests.
* ``ingest``  - ratings CSV lines typed and quarantined as files land.
* ``jobs``    - the above run over the delivered tables until every file has arrived.
"""
