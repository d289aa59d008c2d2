"""Incremental versions of the batch jobs, for continuously arriving data.

Every stream takes a streaming DataFrame and an output directory, stores its checkpoint there, and resumes from
it on restart. Sources can deliver duplicates and rows that are days late; each row is counted exactly once.
A micro-batch reads only the affected shards and writes only the affected rows. Writes are idempotent,
so replaying a batch after a restart neither loses nor duplicates data.
"""
