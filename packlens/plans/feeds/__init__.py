"""Raw feed ingestion and data quality audits."""
