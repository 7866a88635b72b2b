"""Column expressions: predicates, code handling, dates, CSV text and JSON payloads."""
