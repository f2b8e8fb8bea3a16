"""Column-level building blocks: tokens, dates, geo distances, JSON checks."""
