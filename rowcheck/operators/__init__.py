"""DataFrame operators: scoring, flags, quarantine, enrichment, diagnostics."""
