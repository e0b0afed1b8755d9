-- Latest write state of every match and dataset in the ledger.
SELECT match_id, dataset, ingest_date, state, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, dataset
                                 ORDER BY updated_at DESC, (state = 'written') DESC, ingest_date DESC) AS rn
    FROM write_ledger
) WHERE rn = 1
