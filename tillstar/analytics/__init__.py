"""Reports on profitability, shipping and customers. Each counts every fact row exactly once."""
