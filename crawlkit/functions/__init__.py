"""Column-level helpers: URL rules, text rules and per-row parsers used inside Arrow tasks."""
