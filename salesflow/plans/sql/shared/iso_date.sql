CASE WHEN regexp_full_match(iso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND iso >= '0001'
     THEN try_cast(iso AS DATE) END
