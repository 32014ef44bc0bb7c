"""Jobs that build and maintain subscriber-level tables: the cohort, KPIs and time series."""
