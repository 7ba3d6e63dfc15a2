"""Muster: a workforce data mart built from Spark DataFrame jobs.

``functions`` holds column expressions, ``operators`` the shared DataFrame transformations,
``sources`` the readers and writers, ``plans`` the batch jobs and ``streaming`` the incremental jobs.
"""

from muster.run import Run
from muster.session import build_session

__all__ = ["Run", "build_session"]
