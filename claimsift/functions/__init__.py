"""Row-level functions: column expressions and vectorized text helpers."""
