"""Column expressions for text, dates, amounts, CSV fields and deterministic sampling. No UDFs."""
