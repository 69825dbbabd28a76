"""Column expressions shared by the sources and operators."""

from tessera.functions.parse import (
    fixed_field,
    nonempty,
    plain_decimal,
    plain_integer,
)
from tessera.functions.text import TOKEN_PATTERN, ascii_terms, base_name, is_hidden_name

__all__ = [
    "TOKEN_PATTERN",
    "ascii_terms",
    "base_name",
    "fixed_field",
    "is_hidden_name",
    "nonempty",
    "plain_decimal",
    "plain_integer",
]
