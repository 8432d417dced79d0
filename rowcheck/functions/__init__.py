"""Column-expression builders: rule predicates, keyed draws, payload parsing."""
