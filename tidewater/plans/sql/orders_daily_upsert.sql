-- The report table after merging the latest accepted file.
{daily_merge}
SELECT * FROM merged
