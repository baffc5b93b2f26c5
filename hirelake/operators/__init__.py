"""DataFrame-to-DataFrame operators: line cleaning, audits, diagnostics, snapshots, aggregates."""
