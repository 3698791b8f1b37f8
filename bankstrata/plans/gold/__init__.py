"""Gold layer jobs: KPIs and reports on accounts, branches, customers and loans."""
