"""kinlog: care-log and home-sensor analytics as Spark DataFrame jobs.

Operators in :mod:`kinlog.operators` are pure DataFrame-to-DataFrame
transformations; :mod:`kinlog.sources` reads the raw tables with explicit
schemas; :mod:`kinlog.plans` composes operators into whole jobs over a folder
of tables; :mod:`kinlog.streaming` runs the incremental variants.
"""

__version__ = "0.1.0"
