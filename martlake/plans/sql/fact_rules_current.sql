SELECT after.source_table AS source_table, after.source_type AS source_type,
       after.sink_table AS sink_table, after.sink_columns AS sink_columns
FROM (SELECT *,
             CASE WHEN op = 'd' THEN before.source_table ELSE after.source_table END AS k1,
             CASE WHEN op = 'd' THEN before.source_type ELSE after.source_type END AS k2
      FROM fact_rules)
QUALIFY row_number() OVER (PARTITION BY k1, k2 ORDER BY seq DESC) = 1 AND op <> 'd'
