"""Governance of employee data: access control, retention and erasure."""
