CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN try_cast(trim(text) AS BIGINT) END
