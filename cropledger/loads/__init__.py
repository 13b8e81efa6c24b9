"""Jobs that validate staging sheets and write to clean and error tables.

Each module defines a subject area's tables, its validation functions, which only transform
DataFrames, and its jobs, which take a :class:`~cropledger.loads.run.Run` and write the results.
"""
