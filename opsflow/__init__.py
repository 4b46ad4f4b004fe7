"""opsflow: operational data jobs for relational database fleets, written as Spark DataFrame plans.

Families of work:

* incremental mirroring with cursors and key upserts (:mod:`opsflow.operators.mirror`),
* interval extracts, exports and table builds (:mod:`opsflow.operators.intervals`),
* row and file retention (:mod:`opsflow.operators.retention`),
* fleet monitoring over sessions, disks, clusters and login probes (:mod:`opsflow.operators.sessions`,
  :mod:`opsflow.operators.hosts`, :mod:`opsflow.operators.probes`),
* archive checks, lineage and feeds (:mod:`opsflow.operators.archives`, :mod:`opsflow.operators.lineage`,
  :mod:`opsflow.operators.feeds`),
* access-log and ledger analytics (:mod:`opsflow.operators.access`, :mod:`opsflow.operators.ledger`),
* Structured Streaming forms of the recurring jobs (:mod:`opsflow.streaming`).

Every operator is a function from DataFrames to a DataFrame; the jobs in :mod:`opsflow.plans` read tables,
apply operators and write results.
"""

__all__ = ["session"]
