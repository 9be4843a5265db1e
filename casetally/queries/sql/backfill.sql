WITH {views}
SELECT * FROM period_rows
