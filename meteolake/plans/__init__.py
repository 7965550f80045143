"""Query plans: one function per report, check or load, each returning a lazy DataFrame.

Every function takes ``(spark, source, ...)`` where ``source`` is a warehouse
folder or a :class:`meteolake.tables.Tables`, so the same plan runs over
stored tables and over in-memory frames in tests.
"""
