SELECT * FROM monthly_recharges
