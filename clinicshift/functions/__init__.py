"""Column expressions shared by the operators (identifiers, money, keys)."""

from clinicshift.functions.identity import stable_id, utf16_length
from clinicshift.functions.money import credit_flag_to_cents, major_to_cents
from clinicshift.functions.keys import is_blank, has_edge_whitespace

__all__ = [
    "stable_id",
    "utf16_length",
    "major_to_cents",
    "credit_flag_to_cents",
    "is_blank",
    "has_edge_whitespace",
]
