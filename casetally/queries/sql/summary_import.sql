WITH {views}
SELECT * FROM imported_rows
