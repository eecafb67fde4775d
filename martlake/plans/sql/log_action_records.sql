-- needs: repaired_log
SELECT common, page, ts, seq, CAST(unnest(generate_series(1, len(actions))) AS INTEGER) AS pos,
       unnest(actions) AS action
FROM repaired_log WHERE start IS NULL AND page IS NOT NULL AND len(actions) > 0
