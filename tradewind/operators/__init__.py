"""Table-level operators: cleaning, conformance and key validation, integrity checks, merges."""
