SELECT *, subscribers / sum(subscribers) OVER (PARTITION BY circle, from_combo) AS share
FROM combo_moves
