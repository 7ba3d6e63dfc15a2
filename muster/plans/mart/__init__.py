"""The people data mart: source tables, dimensions and facts.

Each ``load_*`` function writes one table. Functions that fetch a table for a downstream step, such as
``get_effective_jobs`` or ``get_worker_history``, read it from the run's warehouse if it is stored there and
otherwise derive it from the raw feeds. This lets every job run standalone or as part of the daily batch.
"""
