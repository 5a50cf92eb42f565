"""The orders reporting job.

Landed order files arrive as CSV text (``order_id, customer_id,
purchase_date, amount``).  A run checks each file, keeps orders above a
minimum amount, joins them to the customers table, merges them into the
report table on ``order_id`` and rebuilds the four-column essential report:
customer name, purchase date, the customer's whole-number mean order amount
in that year and, for customers whose total is above a threshold, their
whole-number total.

The input of most functions here is the raw feed: one row per data line of
a landed file with its ``feed_file`` and ``landed_at``, fields still text
(see :func:`tidewater.sources.order_files.read_order_files`).
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.money import AMOUNT_TYPE
from tidewater.functions.parsing import blank_to_null, fails, us_date, whole_number
from tidewater.operators.enrich import enrich_orders
from tidewater.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension
from tidewater.operators.merge import merge_changes
from tidewater.operators.relational import filter_min_amount
from tidewater.session import materialize_table, run_storage, workspace
from tidewater.sinks.tables import append_columns, materialize, replace_table, write_table

log = logging.getLogger(__name__)

MIN_AMOUNT = 150
MIN_TOTAL = 300
#: Columns the merge takes from the joined orders, in order.
MERGE_COLUMNS = ["customer_id", "customer_name", "order_id", "purchase_date", "amount", "type"]
#: Columns a matched order takes from the newer file.
UPDATE_COLUMNS = ["customer_id", "customer_name"]
TARGET_SCHEMA = ("order_id string, customer_id string, customer_name string, "
                 "purchase_date date, amount decimal(18,2), type string")
TARGET_COLUMNS = ["order_id", "customer_id", "customer_name", "purchase_date", "amount", "type"]
ESSENTIAL_SCHEMA = ("customer_name string, purchase_date date, "
                    "avg_purchase_per_year decimal(38,0), total_purchase_amount decimal(38,0)")
ESSENTIAL_COLUMNS = ["customer_name", "purchase_date", "avg_purchase_per_year", "total_purchase_amount"]
FILE_ORDER = ["file_landed_at", "feed_file"]


class FileRejected(RuntimeError):
    """A landed file failed validation; nothing was written for it."""


def parse_feed(raw: DataFrame) -> DataFrame:
    """Type the raw feed: empty text is NULL, ids are kept exactly, the date
    becomes a date and the amount a bigint; ``bad_date`` and ``bad_amount``
    flag text that is present but does not parse.  Each parser runs once per
    row: the flags read the typed columns of the projection below them."""
    texts = raw.select(
        "feed_file", "landed_at",
        blank_to_null(F.col("order_id")).alias("order_id"),
        blank_to_null(F.col("customer_id")).alias("customer_id"),
        blank_to_null(F.col("purchase_date")).alias("_date_text"),
        blank_to_null(F.col("amount")).alias("_amount_text"))
    typed = texts.withColumns({"purchase_date": us_date(F.col("_date_text")),
                               "amount": whole_number(F.col("_amount_text"))})
    return typed.select(
        "feed_file", "landed_at", "order_id", "customer_id", "purchase_date", "amount",
        fails(F.col("_date_text"), F.col("purchase_date")).alias("bad_date"),
        fails(F.col("_amount_text"), F.col("amount")).alias("bad_amount"))


def customers_for_join(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "type")


def join_orders_customers(orders: DataFrame, customers: DataFrame,
                          max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                          keep=("feed_file",)) -> DataFrame:
    """Inner join on exactly equal ``customer_id``; NULL ids never match and a
    repeated customer id multiplies rows.  Yields the six merge columns plus
    ``keep``."""
    keep = [c for c in keep if c in orders.columns]
    joined = join_dimension(orders.select("order_id", "customer_id", "purchase_date", "amount", *keep),
                            customers_for_join(customers), ["customer_id"], "inner", max_broadcast_rows)
    return joined.select("customer_id", "customer_name", "order_id", "purchase_date",
                         F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "type", *keep)


def orders_customer_join(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Orders above ``min_amount`` from all landed files, joined to customers.

    Rows with an unparseable date or amount are dropped; no file is rejected.
    """
    parsed = parse_feed(raw).where(~F.col("bad_date"))
    return join_orders_customers(filter_min_amount(parsed, min_amount), customers,
                                 max_broadcast_rows, keep=())


def _file_stats(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("feed_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_date").alias("bad_date_rows"),
        F.count_if("bad_amount").alias("bad_amount_rows"))


def _merge_candidates(parsed: DataFrame, customers: DataFrame, min_amount,
                      max_broadcast_rows: int, broadcast: bool | None = None) -> DataFrame:
    """Rows of every file that would reach the merge if the file is accepted."""
    joined = join_dimension(filter_min_amount(parsed, min_amount)
                            .select("order_id", "customer_id", "purchase_date", "amount", "feed_file"),
                            customers_for_join(customers), ["customer_id"], "inner",
                            max_broadcast_rows, broadcast)
    return joined.select("customer_id", "customer_name", "order_id", "purchase_date",
                         F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "type", "feed_file")


def _checks(stats: DataFrame, candidates: DataFrame) -> DataFrame:
    repeated = (candidates.where(F.col("order_id").isNotNull())
                .groupBy("feed_file", "order_id").count().where(F.col("count") > 1)
                .groupBy("feed_file").agg(F.count(F.lit(1)).alias("repeated_order_ids")))
    return (stats.join(repeated, "feed_file", "left")
            .select("feed_file", "landed_at", "rows", "bad_date_rows", "bad_amount_rows",
                    F.coalesce("repeated_order_ids", F.lit(0)).alias("repeated_order_ids"))
            .withColumn("accepted", (F.col("bad_date_rows") == 0) & (F.col("bad_amount_rows") == 0)
                        & (F.col("repeated_order_ids") == 0)))


def validate_files(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per landed file: its landing time (the earliest, should a file
    carry several), row count, fault counts and whether the merge accepts it.

    ``repeated_order_ids`` counts non-null order ids that occur more than once
    among the file's rows that reach the merge (amount above ``min_amount``,
    customer found).  Every count is a partial aggregate, so a very large
    file is counted in parallel by all tasks that read it.
    """
    parsed = parse_feed(raw)
    return _checks(_file_stats(parsed),
                   _merge_candidates(parsed, customers, min_amount, max_broadcast_rows))


def rejection_reasons(validation: DataFrame) -> DataFrame:
    """Rejected files with a readable reason."""
    reason = F.concat_ws("; ",
                         F.when(F.col("bad_date_rows") > 0, F.format_string("%d bad dates", "bad_date_rows")),
                         F.when(F.col("bad_amount_rows") > 0, F.format_string("%d bad amounts", "bad_amount_rows")),
                         F.when(F.col("repeated_order_ids") > 0,
                                F.format_string("%d repeated order ids", "repeated_order_ids")))
    return (validation.where(~F.col("accepted"))
            .select("feed_file", "landed_at", reason.alias("reason")))


def _accepted(candidates: DataFrame, checks: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Candidate rows of accepted files with the file's landing time.  The
    list of files is broadcast when small; otherwise very large files are
    salted in the shuffle join, since one file may hold a large share of rows."""
    accepted = checks.where("accepted").select("feed_file", F.col("landed_at").alias("file_landed_at"))
    return join_dimension(candidates, accepted, ["feed_file"], "inner", max_broadcast_rows)


def merge_turns(checks: DataFrame) -> DataFrame:
    """``feed_file`` and ``turn`` of every accepted file: numbers that rise in merge
    order, with gaps.  A merge that carries them shuffles eight bytes a row
    instead of each file's name and landing time.  Store the result before use."""
    return (checks.where("accepted").orderBy("landed_at", "feed_file")
            .select("feed_file", F.monotonically_increasing_id().alias("turn")))


def accepted_changes(raw: DataFrame, customers: DataFrame, validation: DataFrame,
                     min_amount=MIN_AMOUNT,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The merge source of every accepted file: six merge columns plus the
    file's name and landing time, which order the merges."""
    candidates = _merge_candidates(parse_feed(raw), customers, min_amount, max_broadcast_rows)
    return _accepted(candidates, validation, max_broadcast_rows)


def changes_with_checks(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                        folder: str | None = None) -> tuple:
    """``(merge source of accepted files with their order columns, file checks)``.

    The candidates and checks are stored under ``folder`` (overwritten) when
    given, else in fresh workspace folders."""
    parsed = parse_feed(raw).persist(StorageLevel.MEMORY_AND_DISK)

    def store(df, name):
        if folder is None:
            return materialize_table(df, name)
        return write_table(df, f"{folder}/{name}")

    try:
        candidates = store(_merge_candidates(parsed, customers, min_amount, max_broadcast_rows),
                           "merge-candidates")
        checks = store(_checks(_file_stats(parsed), candidates), "file-checks")
    finally:
        parsed.unpersist()
    return _accepted(candidates, checks, max_broadcast_rows), checks


def merge_accepted(target: DataFrame, changes: DataFrame, mode: str = "update",
                   narrow_insert: bool = False) -> DataFrame:
    """Merge accepted changes (carrying ``file_landed_at`` and ``feed_file``) into ``target``."""
    return merge_changes(target.select(*TARGET_COLUMNS), changes, "order_id", FILE_ORDER,
                         UPDATE_COLUMNS, mode, UPDATE_COLUMNS if narrow_insert else None)


def replay_with_checks(raw: DataFrame, customers: DataFrame, target: DataFrame, mode: str = "update",
                       narrow_insert: bool = False, min_amount=MIN_AMOUNT,
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple:
    """``(merged target, file checks)``; see :func:`replay_merges`.

    The joined candidate rows of every file (the merge source before file
    acceptance) and the file checks are stored once; the feed is parsed once
    and kept for the per-file counts, so it is read a single time.
    """
    changes, checks = changes_with_checks(raw, customers, min_amount, max_broadcast_rows)
    return merge_accepted(target, changes, mode, narrow_insert), checks


def replay_merges(raw: DataFrame, customers: DataFrame, target: DataFrame, mode: str = "update",
                  narrow_insert: bool = False, min_amount=MIN_AMOUNT,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The target table after merging every accepted file, in order of
    landing time then file name, as one distributed plan.

    A matched ``order_id`` takes the newer ``customer_id`` and
    ``customer_name`` (``update``) or is left alone (``ignore``); other rows
    are inserted with all six columns, or with the updated columns only when
    ``narrow_insert`` is set.  Rejected files are never merged.
    """
    return replay_with_checks(raw, customers, target, mode, narrow_insert, min_amount,
                              max_broadcast_rows)[0]


def essential_report(enriched: DataFrame) -> DataFrame:
    """The four essential columns from an enriched table carrying whole-number figures."""
    return enriched.select("customer_name", "purchase_date",
                           F.col("avg_purchase_whole").alias("avg_purchase_per_year"),
                           F.col("total_purchase_whole").alias("total_purchase_amount"))


def rebuild_report(spark: SparkSession, target: DataFrame, folder: str, min_total=MIN_TOTAL,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   keep_enriched: bool = True) -> DataFrame:
    """Enrich the merged target, store it (unless ``keep_enriched`` is off),
    replace the essential report table with an empty typed one and append
    the four columns, converted to a date and whole numbers.  Returns the
    stored essential report."""
    enriched = enrich_orders(target, min_total, with_whole=True, max_broadcast_rows=max_broadcast_rows)
    if keep_enriched:
        enriched = write_table(enriched, f"{folder}/enriched")
    report_path = f"{folder}/reporting_table_essential"
    replace_table(spark, report_path, ESSENTIAL_SCHEMA)
    return append_columns(spark, essential_report(enriched), report_path, ESSENTIAL_COLUMNS)


def run_orders_job(spark: SparkSession, raw: DataFrame, customers: DataFrame, target: DataFrame,
                   folder: str | None = None, min_amount=MIN_AMOUNT, min_total=MIN_TOTAL,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> dict:
    """Replay every landed file through load, filter, join and merge, then
    rebuild the essential report.

    Writes, under ``folder``: ``merge_candidates`` (the filtered orders of
    every file joined to customers), ``file_checks`` (validation of every
    file), ``rejected_files``, ``merge_turns`` (the order of the accepted files),
    ``reporting_table`` (the merged target),
    ``enriched`` and ``reporting_table_essential``.  Rejected files are logged and listed,
    never merged.  Returns the stored tables by name.
    """
    folder = folder or workspace(spark, "orders")
    parsed = parse_feed(raw).persist(StorageLevel.MEMORY_AND_DISK)
    candidates = write_table(_merge_candidates(parsed, customers, min_amount, max_broadcast_rows),
                             f"{folder}/merge_candidates")
    checks = write_table(_checks(_file_stats(parsed), candidates), f"{folder}/file_checks")
    parsed.unpersist()
    rejected = write_table(rejection_reasons(checks), f"{folder}/rejected_files")
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("orders job: %d landed files rejected; see %s/rejected_files", n_rejected, folder)
    turns = write_table(merge_turns(checks), f"{folder}/merge_turns")
    changes = join_dimension(candidates, turns, ["feed_file"], "inner", max_broadcast_rows)
    merged = write_table(merge_changes(target.select(*TARGET_COLUMNS), changes, "order_id", ["turn"], UPDATE_COLUMNS),
                         f"{folder}/reporting_table")
    report = rebuild_report(spark, merged, folder, min_total, max_broadcast_rows)
    return {"file_checks": checks, "rejected_files": rejected, "reporting_table": merged,
            "reporting_table_essential": report}


def run_daily_file(spark: SparkSession, raw: DataFrame, customers: DataFrame, target: DataFrame,
                   feed_file: str, folder: str | None = None, min_amount=MIN_AMOUNT,
                   min_total=MIN_TOTAL,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One scheduled run for a single landed file against the existing report table.

    Raises :class:`FileRejected`, before writing anything, when the file
    fails validation.  Otherwise merges it, stores the merged target and
    returns the rebuilt essential report.  Running the same file twice gives
    the same report.
    """
    one_file = raw.where(F.col("feed_file") == F.lit(feed_file))
    checks = validate_files(one_file, customers, min_amount, max_broadcast_rows).collect()
    if not checks:
        raise FileRejected(f"{feed_file}: no such landed file")
    check = checks[0]
    if not check["accepted"]:
        raise FileRejected(f"{feed_file}: {check['bad_date_rows']} bad dates, "
                           f"{check['bad_amount_rows']} bad amounts, "
                           f"{check['repeated_order_ids']} repeated order ids")
    folder = folder or workspace(spark, "orders-daily")
    source = join_orders_customers(filter_min_amount(parse_feed(one_file), min_amount), customers,
                                   max_broadcast_rows, keep=())
    changes = source.withColumn("file_landed_at", F.lit(check["landed_at"])) \
                    .withColumn("feed_file", F.lit(feed_file))
    merged = write_table(merge_changes(target.select(*TARGET_COLUMNS), changes, "order_id", FILE_ORDER,
                                       UPDATE_COLUMNS),
                         f"{folder}/reporting_table")
    return rebuild_report(spark, merged, folder, min_total, max_broadcast_rows)


def latest_accepted_file(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT) -> str:
    """Name of the most recently landed file that passes validation."""
    row = (validate_files(raw, customers, min_amount).where("accepted")
           .orderBy(F.col("landed_at").desc(), F.col("feed_file").desc())
           .select("feed_file").first())
    if row is None:
        raise FileRejected("no landed file passes validation")
    return row["feed_file"]


# Jobs over a folder of stored tables: ``order_feed`` (the raw feed),
# ``customer_master`` (customers) and ``report_snapshot`` (the report table).

def feed_tables(spark: SparkSession, folder: str):
    """The raw feed, the customers and the report table stored under ``folder``."""
    from tidewater.sources.tables import read_table, spread
    return (spread(read_table(spark, folder, "order_feed")), read_table(spark, folder, "customer_master"),
            read_table(spark, folder, "report_snapshot"))


def customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table read by name as the join input, every row kept as
    stored, spread over the cluster's parallelism when stored in few splits."""
    from tidewater.sources.tables import read_table, spread, table_scan
    name = f"customers_{uuid.uuid4().hex}"
    materialize(spread(read_table(spark, folder, "customer_master")), name)
    return table_scan(spark, name)


def joined_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders above 150 from every landed file joined to their customers."""
    raw, customers, _ = feed_tables(spark, folder)
    return orders_customer_join(raw, customers)


def file_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every landed file: fault counts and acceptance."""
    raw, customers, _ = feed_tables(spark, folder)
    return validate_files(raw, customers)


def merged_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table after merging every accepted landed file (update mode)."""
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = run.keep(workspace(spark, "orders-merge"))
        return write_table(replay_merges(raw, customers, target), f"{out}/reporting_table")


def merged_target_ignore_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table after merging every accepted file in ``ignore`` mode."""
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = run.keep(workspace(spark, "orders-merge-ignore"))
        return write_table(replay_merges(raw, customers, target, mode="ignore"), f"{out}/reporting_table")


def merged_target_narrow_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table after merging every accepted file, new orders
    inserting only customer id and name."""
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = run.keep(workspace(spark, "orders-merge-narrow"))
        return write_table(replay_merges(raw, customers, target, narrow_insert=True), f"{out}/reporting_table")


def orders_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole orders job over every landed file; returns the essential report."""
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = workspace(spark, "orders")
        run.keep(f"{out}/reporting_table_essential")
        return run_orders_job(spark, raw, customers, target, out)["reporting_table_essential"]


def daily_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run for the most recently landed file that passes
    validation, against the stored report table."""
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = workspace(spark, "orders-daily")
        run.keep(f"{out}/reporting_table_essential")
        return run_daily_file(spark, raw, customers, target, latest_accepted_file(raw, customers), out)


def daily_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table, partitioned by order id, after merging the most
    recently landed file that passes validation; the other partitions stay as they are."""
    from tidewater.sinks.partitioned import upsert_partitioned, write_partitioned
    raw, customers, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = run.keep(workspace(spark, "orders-partitioned"))
        write_partitioned(target.select(*TARGET_COLUMNS), out, "order_id")
        latest = raw.where(F.col("feed_file") == latest_accepted_file(raw, customers))
        source = join_orders_customers(filter_min_amount(parse_feed(latest), MIN_AMOUNT), customers, keep=())
        return upsert_partitioned(spark, out, source, "order_id", UPDATE_COLUMNS)


def enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table with date, year, yearly mean and big-spender total."""
    _, _, target = feed_tables(spark, folder)
    return enrich_orders(target, MIN_TOTAL)


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first two enriched rows by order id.  Enrichment is row by row once
    the whole table's figures are known, so the two rows are taken first
    (a top-k, no sort of the table) and only they are joined to the figures."""
    from tidewater.operators.relational import preview_rows
    _, _, target = feed_tables(spark, folder)
    first = preview_rows(target, 2, "order_id")
    return preview_rows(enrich_orders(first, MIN_TOTAL, stats_from=target), 2, "order_id")


def report_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """The essential report rebuilt from the stored report table alone."""
    _, _, target = feed_tables(spark, folder)
    with run_storage(spark) as run:
        out = workspace(spark, "report-rebuild")
        run.keep(f"{out}/reporting_table_essential")
        return rebuild_report(spark, target.select(*TARGET_COLUMNS), out)


def customer_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total order amount per customer in the report table."""
    from tidewater.operators.aggregates import total_per_customer
    _, _, target = feed_tables(spark, folder)
    return total_per_customer(target)


def customer_yearly_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order amount per customer and year in the report table."""
    from tidewater.operators.aggregates import avg_per_customer_year
    _, _, target = feed_tables(spark, folder)
    return avg_per_customer_year(target)


def high_value_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose total in the report table is above 300."""
    from tidewater.operators.aggregates import high_value_customers
    _, _, target = feed_tables(spark, folder)
    return high_value_customers(target, MIN_TOTAL)


LOADED_SCHEMA = ("feed_file string, landed_at timestamp_ntz, order_id string, customer_id string, "
                 "purchase_date date, amount bigint")


def file_parse_faults(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, unparseable dates and amounts, and a reason
    when the file must be set aside."""
    return _parse_faults(parse_feed(raw))


def _parse_faults(parsed: DataFrame) -> DataFrame:
    checks = _file_stats(parsed)
    reason = F.concat_ws("; ",
                         F.when(F.col("bad_date_rows") > 0, F.format_string("%d bad dates", "bad_date_rows")),
                         F.when(F.col("bad_amount_rows") > 0,
                                F.format_string("%d bad amounts", "bad_amount_rows")))
    return checks.withColumn("reason", F.when((F.col("bad_date_rows") + F.col("bad_amount_rows")) > 0, reason))


def load_order_feed(spark: SparkSession, raw: DataFrame, folder: str,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> dict:
    """Load landed files into one typed orders table, setting aside whole
    files with any unparseable date or amount.

    Writes ``parsed`` (typed rows of every file, so that the files are read
    once), ``file_faults`` (every file), ``set_aside`` (rejected files with
    their reason) and ``orders_loaded`` (typed rows of every good file)
    under ``folder``; returns the last three by name.
    """
    parsed = write_table(parse_feed(raw), f"{folder}/parsed")
    faults = write_table(_parse_faults(parsed), f"{folder}/file_faults")
    set_aside = write_table(faults.where(F.col("reason").isNotNull())
                            .select("feed_file", "landed_at", "reason"), f"{folder}/set_aside")
    good = faults.where(F.col("reason").isNull()).select("feed_file")
    typed = join_dimension(parsed, good, ["feed_file"], "inner", max_broadcast_rows).select(
        "feed_file", "landed_at", "order_id", "customer_id", "purchase_date", "amount")
    loaded = write_table(typed, f"{folder}/orders_loaded")
    n = set_aside.count()
    if n:
        log.warning("order feed load: %d files set aside; see %s/set_aside", n, folder)
    return {"file_faults": faults, "set_aside": set_aside, "orders_loaded": loaded}


def rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file the orders job refuses, with its fault counts and reason."""
    raw, customers, _ = feed_tables(spark, folder)
    checks = validate_files(raw, customers)
    return (checks.where(~F.col("accepted"))
            .join(rejection_reasons(checks).select("feed_file", "reason"), "feed_file")
            .select("feed_file", "landed_at", "rows", "bad_date_rows", "bad_amount_rows",
                    "repeated_order_ids", "reason"))


def landing_summary(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Per landing day: files landed, accepted and refused, feed rows, and the
    rows those accepted files bring to the merge."""
    parsed = parse_feed(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = materialize_table(_merge_candidates(parsed, customers, min_amount, max_broadcast_rows),
                                       "merge-candidates")
        checks = materialize_table(_checks(_file_stats(parsed), candidates), "file-checks")
    finally:
        parsed.unpersist()
    per_file_merged = candidates.groupBy("feed_file").agg(F.count(F.lit(1)).alias("candidate_rows"))
    return (checks.join(per_file_merged, "feed_file", "left")
            .groupBy(F.to_date("landed_at").alias("landing_date"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if("accepted").alias("accepted_files"),
                 F.count_if(~F.col("accepted")).alias("rejected_files"),
                 F.sum("rows").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("accepted"), F.col("candidate_rows"))), F.lit(0))
                 .cast("bigint").alias("merged_rows")))


def landing_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The landing summary over every landed file."""
    raw, customers, _ = feed_tables(spark, folder)
    return landing_summary(raw, customers)
