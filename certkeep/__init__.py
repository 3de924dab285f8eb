"""Training and certification compliance on Spark.

Each domain package (``reports``, ``workflows``, ``quality``, ``access``, ``analytics``,
``models``, ``streaming``, ``plans``) contains DataFrame transformations, plus a ``jobs`` module
that runs them on a folder of Parquet tables.
"""

from certkeep.quality.write_rules import WriteRefused
from certkeep.rules import RuleViolation
from certkeep.run import Run
from certkeep.sources.changes import Changes
from certkeep.sources.pins import StateConflict
from certkeep.sources.store import Store
from certkeep.sources.tables import Tables

__all__ = [
    "Changes",
    "RuleViolation",
    "Run",
    "StateConflict",
    "Store",
    "Tables",
    "WriteRefused",
]
