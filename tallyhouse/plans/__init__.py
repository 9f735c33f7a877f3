"""The three layers of the shop's data warehouse, the batch job that loads them, and their audits."""
