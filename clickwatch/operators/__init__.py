"""DataFrame operators of the detection: ingest, records, profiles, rules, results, reports."""
