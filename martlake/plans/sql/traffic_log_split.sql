-- needs: repaired_log
SELECT common, page, ts, seq FROM repaired_log WHERE start IS NULL AND page IS NOT NULL
