-- needs: repaired_log
SELECT common, page, start, err, displays, actions, ts, seq FROM repaired_log WHERE err IS NOT NULL
