-- Per landing day: files landed, accepted and refused, feed rows, rows merged from accepted files.
{accepted_changes}
, merged_rows AS (SELECT feed_file, count(*) AS n FROM src GROUP BY feed_file)
SELECT CAST(c.landed_at AS DATE) AS landing_date, count(*) AS files,
       count(*) FILTER (WHERE c.accepted) AS accepted_files,
       count(*) FILTER (WHERE NOT c.accepted) AS rejected_files,
       sum(c.rows) AS rows,
       coalesce(sum(CASE WHEN c.accepted THEN m.n END), 0) AS merged_rows
FROM checks c LEFT JOIN merged_rows m USING (feed_file)
GROUP BY 1
