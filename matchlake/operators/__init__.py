"""DataFrame-to-DataFrame operators over telemetry, documents, catalog and ledger."""
