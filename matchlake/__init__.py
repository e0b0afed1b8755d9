"""matchlake: Spark jobs for battle-royale match data.

Telemetry event logs, match and sample API responses, staged manifests, a
write ledger and a game catalog become typed, partitioned tables and reports.
See ``matchlake.jobs`` for ready-to-run jobs and the subpackages for the
operators they are built from.
"""
