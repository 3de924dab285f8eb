"""Operational reports on requests and departments."""
