SELECT * FROM kpi_rows
