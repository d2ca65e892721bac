"""End-to-end batch jobs. Each takes input DataFrames and a ``target`` directory.

A job writes its tables to named subdirectories of the target, overwriting the output of any previous run,
and returns its main result read back from storage.
"""
