"""Tests for the jobs' resource footprint: broadcasts, shuffles and disk usage."""
