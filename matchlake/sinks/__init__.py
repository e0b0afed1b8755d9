"""Writers and stored tables: silver store and ledger, warehouse, manifests, snapshots, landing."""
