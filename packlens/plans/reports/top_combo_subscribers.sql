SELECT * FROM kpi_rows SEMI JOIN (FROM ranked_combos WHERE size_rank <= 200) USING (circle, rchg_p)
