"""Streaming jobs. Each maintains tables in an output directory and resumes from its checkpoint there.

The ``stream_*`` functions process all available input in a data directory and return the job's result. To run
a job continuously, instantiate its class and call ``start`` with any stream that has the same schema.
"""
