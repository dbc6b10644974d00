"""Streaming jobs that maintain the tables in the ``live`` schema.

Each job takes streaming DataFrames and a warehouse. With ``interval=None`` it processes all available data and
returns the contents of its output table; with a trigger interval such as ``"5 minutes"`` it runs until stopped. In
both modes, the next call resumes from the checkpoint stored in the warehouse.
"""
