-- One scheduled run: the latest accepted file merged into the report table, then the essential report.
{daily_merge}
{essential_report}
