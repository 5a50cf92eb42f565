-- The essential report rebuilt from the report table as it stands.
WITH merged AS (SELECT * FROM report_snapshot)
{essential_report}
