WITH {views}
SELECT * FROM every_day
