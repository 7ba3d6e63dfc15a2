"""Batch jobs, grouped by subject area.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also accept the settings of `muster.run.Run.start`: ``output``, ``data_date`` and ``batch_id``.
"""
