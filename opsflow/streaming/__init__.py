"""Structured Streaming forms of the recurring jobs.

Each job reads a table's landed files as a stream, applies the same operators as its batch form and writes to
an exactly-once sink under a checkpoint, so a stop and restart continues where it left off:

* the ledger replay is stateless and appends to a file sink partitioned by day;
* the monitoring rules (availability, disk and cluster alerts, busy users, long-running sessions, failed logins, access
  sessions) are the batch rules on a stream with a watermark: Spark's own state drops repeats and holds groups until they are
  complete, and a file sink takes each result once. Rows may arrive later than newer ones by the job's ``delay``;
* the hourly export writes an hour once event time has passed it, and again for later rows;
* the mirror merges each micro-batch into only the key ranges it touches. Both publish through the versioned store, which records
  the batch id, so a replayed micro-batch changes nothing.

So every stream equals its batch form once newer rows have moved event time past the last result.
"""
