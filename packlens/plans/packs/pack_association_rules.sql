SELECT * REPLACE (array_to_string(antecedent, '_') AS antecedent) FROM rules
