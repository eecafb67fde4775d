SELECT after.source_table AS source_table, after.sink_table AS sink_table,
       after.sink_family AS sink_family, after.sink_columns AS sink_columns,
       after.sink_row_key AS sink_row_key
FROM (SELECT *, CASE WHEN op = 'd' THEN before.source_table ELSE after.source_table END AS k FROM dim_rules)
QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1 AND op <> 'd'
