"""Analyses implemented as DataFrame transformations, independent of input and output locations.

Most are lazy and only build a query plan. Those that need metrics from a DataFrame or read it twice
materialize it eagerly as a checkpoint in the shared directory.
"""
