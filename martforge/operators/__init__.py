"""Generic DataFrame operators: keyed de-duplication, merges, surrogate keys, as-of lookup, ranks."""
