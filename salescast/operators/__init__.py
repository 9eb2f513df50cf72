"""DataFrame operators: ledger, sales, series, features, diagnostics, models and answers."""
