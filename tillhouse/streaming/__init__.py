"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and a directory for its tables and checkpoint, and resumes from
that checkpoint on restart. ``interval`` is the trigger interval; None processes all available data and then stops.
By default, results do not depend on arrival order or lateness, which requires unbounded state. Setting ``horizon``
(the watermark delay) bounds the state, at the cost of dropping rows that arrive later than that.
"""
