SELECT * REPLACE (valor::DOUBLE AS valor) FROM ({{shared/wide_lines}})
