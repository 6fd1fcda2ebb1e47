"""intervalflow: incremental, resumable processing of time-stamped records on Spark.

A time range is cut into intervals; each interval's records are numbered into
ordered batches and handed to a user-supplied processor; an append-only ledger
keeps progress per processor key and interval so that work resumes after a
failure, stays a set lag behind the clock, redoes old intervals for late data,
and replays history for a new processor version.
"""

__version__ = "0.1.0"
