"""marketlens: batch and streaming analytics for app-marketplace listings and user reviews.

The library is a set of DataFrame-to-DataFrame operators (``operators``), scalar column
builders (``functions``), readers and writers (``sources``), multi-step jobs (``plans``)
and Structured Streaming jobs (``streaming``). ``jobs`` binds them to a folder of input
tables so each named query can be run as ``jobs.<name>(spark, data_dir)``.
"""

__all__ = ["schemas", "jobs"]
