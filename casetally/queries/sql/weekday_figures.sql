-- The dashboard without a date limit, and without the write time, which a stream does not fix.
WITH {views}
SELECT * EXCLUDE (last_updated) FROM weekday_rows
