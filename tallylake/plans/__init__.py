"""The lake's jobs and reports as Spark plans.

- ``validation``: shared survivor selection and reject reasons.
- ``dimensions``: customers, accounts and investments from their latest snapshots.
- ``transactions``: validation, cleaning and the insert-only month merge.
- ``curated``: the fact table and its four marts.
- ``reports``: business questions over the curated tables.
- ``quality``: reconciliation, fault injection and equivalence checks.
- ``loads``: the incremental jobs that write the lake and its ledger.
- ``catalog_tables``: catalog registration of the curated tables.
"""
