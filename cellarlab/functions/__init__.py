"""Column expressions used across the package (all JVM-side, codegen-friendly)."""

from cellarlab.functions.columns import (
    all_present,
    any_missing,
    high_quality_label,
    is_missing,
    is_red_flag,
    lot_key,
    seeded_hash,
    valid_number,
)

__all__ = [
    "all_present",
    "any_missing",
    "high_quality_label",
    "is_missing",
    "is_red_flag",
    "lot_key",
    "seeded_hash",
    "valid_number",
]
