"""Reusable distributed operators built from DataFrame primitives."""

from meteolake.operators.joins import anti_join_null_safe, null_safe_equal
from meteolake.operators.ranking import best_by, numbered_within, take_top
from meteolake.operators.scans import blocked_prefix
from meteolake.operators.sequence import with_global_position

__all__ = [
    "anti_join_null_safe",
    "best_by",
    "blocked_prefix",
    "null_safe_equal",
    "numbered_within",
    "take_top",
    "with_global_position",
]
