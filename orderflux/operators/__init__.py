"""DataFrame operators: record dedup, contract checks, keyed dedup, ordered scans."""
