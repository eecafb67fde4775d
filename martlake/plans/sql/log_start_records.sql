-- needs: repaired_log
SELECT common, start, ts, seq FROM repaired_log WHERE start IS NOT NULL
