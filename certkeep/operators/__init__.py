"""Reusable DataFrame operators shared by the reports, workflows and checks."""
