"""Finance reports: spend against budget, payables, accruals and summaries."""
