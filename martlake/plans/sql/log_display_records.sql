-- needs: repaired_log
SELECT common, page, ts, seq, CAST(unnest(generate_series(1, len(displays))) AS INTEGER) AS pos,
       unnest(displays) AS display
FROM repaired_log WHERE start IS NULL AND page IS NOT NULL AND len(displays) > 0
