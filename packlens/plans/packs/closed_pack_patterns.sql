SELECT small.circle, small.pattern, len(small.items)::INT AS set_size, small.freq,
       count(*) FILTER (large.freq = small.freq) = 1 AS is_closed,
       count(*) = 1 AS is_maximal
FROM frequent_sets small
JOIN frequent_sets large ON small.circle = large.circle AND list_has_all(large.items, small.items)
GROUP BY ALL
