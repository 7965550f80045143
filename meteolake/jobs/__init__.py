"""Jobs that write: ingest, star-schema loads, table declaration, export and layout.

Every job is safe to re-run after a stop: appends are computed as set
differences against what is already stored, so work done before the stop is
never appended twice and work not done is picked up.
"""
