-- needs: fact_rules_current
SELECT DISTINCT ON (c.seq) r.sink_table,
       map_from_entries(list_filter(map_entries(c.data),
                                    lambda e: list_contains(string_split(r.sink_columns, ','), e.key))) AS data,
       c.ts, c.seq
FROM db_changes c
JOIN fact_rules_current r ON c."table" = r.source_table AND c.type = r.source_type
WHERE c.data IS NOT NULL
