SELECT moment::DATE AS day FROM generate_series(DATE '2026-07-20', DATE '2027-01-05', INTERVAL 1 DAY) t(moment)
