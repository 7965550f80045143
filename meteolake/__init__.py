"""meteolake: weather observations as Spark jobs.

Staged HTTP responses of a current-conditions service are validated and
flattened into a reading log, loaded incrementally into a star schema
(cities, conditions, measurements) and reported on per period.  Every step
is a Spark DataFrame plan; Python only drives the plans.
"""

__version__ = "0.1.0"
