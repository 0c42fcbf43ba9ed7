"""DataFrame operators: filters, per-ticker indicators, pair correlation,
upserts and result shaping."""
