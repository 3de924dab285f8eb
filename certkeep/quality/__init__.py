"""Data quality checks for the constraints a relational database would enforce.

Each check returns one row per violation. In strict mode, any violation raises ``RuleViolation``.
"""
