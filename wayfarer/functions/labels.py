"""Status tags for code-list labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefixes that mark a code as not a plain, valid entry (case-sensitive).
INVALID_PREFIX = "INVALID"
COLLAPSED_PREFIX = "Collapsed"
UNASSIGNED_PREFIXES = ("No Country Code", "No PORT Code")


def code_status(label: Column) -> Column:
    """'invalid', 'collapsed', 'unassigned' or 'valid' from the label's prefix."""
    unassigned = label.startswith(UNASSIGNED_PREFIXES[0]) | label.startswith(UNASSIGNED_PREFIXES[1])
    return (
        F.when(label.startswith(INVALID_PREFIX), "invalid")
        .when(label.startswith(COLLAPSED_PREFIX), "collapsed")
        .when(unassigned, "unassigned")
        .otherwise("valid")
    )
