"""Search-service jobs: request cleaning, report lookups, traffic and the batch refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions import key_of_phrase
from dealscope.operators import history, ingest, reports, requests, scoring
from dealscope.operators.ranking import top_rows
from dealscope.plans.analysis import CLEAN_PHRASE_SQL, VALID_SQL, key_sql
from dealscope.plans.analysis import BEST_OFFERS_CTE
from dealscope.plans.history import KEYED_LISTINGS_SQL, retain_sql
from dealscope.plans.ingestion import INGEST_RESPONSES_SQL
from dealscope.schemas import RESULT_COLUMNS, RETAINED_COLUMNS
from dealscope.sources.reports import write_reports
from dealscope.sources.tables import listings, responses, search_requests, stored_reports
from dealscope.sources.workspace import new_location, persist_and_read, write_snapshot

TOP_PHRASES = 20


def validate_search_requests(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Clean typed phrases of search and cached requests, derive keys, reject short ones.

    Rejected requests are written with their reason to ``quarantine`` (or
    a new location in the work folder).
    """
    asked = search_requests(spark, folder).filter(
        F.col("endpoint").isin(requests.SEARCH, requests.CACHED)
    )
    cleaned = requests.clean_requests(asked)
    rejected = cleaned.filter(~F.col("valid")).select(
        "request_id", "endpoint", "phrase", "requested_at", "reason"
    )
    write_snapshot(rejected, quarantine or new_location(spark, "rejected_requests"))
    return cleaned.select("request_id", "endpoint", "clean_phrase", "query_key", "valid")


def lookup_cached_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Answer cached-report requests from the stored reports, flagging misses."""
    found = requests.lookup_reports(search_requests(spark, folder), stored_reports(spark, folder))
    return found.drop("requested_at")


def tracked_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that have a stored report, as the tracked-products view lists them."""
    return reports.tracked(stored_reports(spark, folder))


def stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reports older than the newest history for their key."""
    return reports.stale(stored_reports(spark, folder), listings(spark, folder))


def report_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored best price per platform against a fresh analysis of the same phrase."""
    valid = scoring.filter_valid_prices(listings(spark, folder))
    best = scoring.platform_stats(valid).select(
        "search_query", "platform", F.col("min_price").alias("price")
    )
    return reports.drift(stored_reports(spark, folder), best)


def request_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Service requests per endpoint in each hour."""
    return requests.hourly_volume(search_requests(spark, folder))


def top_requested_phrases(spark: SparkSession, folder: str, k: int = TOP_PHRASES) -> DataFrame:
    """The ``k`` most searched phrase keys, ties by key."""
    counts = requests.requests_per_key(search_requests(spark, folder))
    top = top_rows(counts, [F.col("requests").desc(), F.col("query_key").asc()], k, "rank")
    return top.select("rank", "query_key", "requests")


def cache_hit_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, cached-report requests and how many found a report."""
    lookups = requests.lookup_reports(search_requests(spark, folder), stored_reports(spark, folder))
    return requests.daily_hit_rate(lookups)


def unanswered_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted searches whose key has neither history nor a stored report."""
    history_keys = (
        listings(spark, folder)
        .select(key_of_phrase("search_query").alias("query_key"))
        .filter(F.col("query_key").isNotNull())
        .distinct()
    )
    report_keys = stored_reports(spark, folder).select("query_key")
    return requests.unanswered(search_requests(spark, folder), history_keys, report_keys)


def requested_phrases(requests_batch: DataFrame) -> DataFrame:
    """Per requested key: the phrase as last requested and when.

    One row per key; the latest request wins, ties broken by request id.
    """
    asked = requests.valid_searches(requests_batch)
    last = F.max_by(F.struct("clean_phrase", "requested_at"), F.struct("requested_at", "request_id"))
    return asked.groupBy("query_key").agg(last.alias("_last")).select(
        "query_key", F.col("_last.clean_phrase").alias("phrase"),
        F.col("_last.requested_at").alias("asked_at"),
    )


def refresh_history(
    latest: DataFrame, responses_batch: DataFrame, history_table: DataFrame, keep: int = history.KEEP
) -> DataFrame:
    """Ingest the saved responses of the requested keys and append them to the history.

    The history is then retained to ``keep`` rows per key.  Responses whose
    rows the history already holds are not appended again, so a repeated or
    overlapping batch changes nothing.  (A response pushed out altogether is
    older than all that is kept, and would be pushed out again.)
    """
    keys = latest.select(F.col("query_key").alias("_key"))
    fetched = responses_batch.join(
        keys, key_of_phrase(responses_batch["search_query"]) == F.col("_key"), "left_semi"
    )
    held = history_table.select("response_id").filter(F.col("response_id").isNotNull()).distinct()
    fetched = fetched.join(held, "response_id", "left_anti").select(*responses_batch.columns)
    new_rows = ingest.ingest(fetched).withColumn("date", F.col("date").cast("string"))
    return history.append_history(history_table, new_rows, keep)


def refresh_reports(latest: DataFrame, new_history: DataFrame, reports_table: DataFrame) -> DataFrame:
    """Re-score the requested keys over the new history and replace their reports.

    Each key is analysed for the phrase as it was last requested (analysis
    matches the phrase exactly), and its best offers are nested into a
    report stamped with that request's time.  Keys with no usable listing
    keep their old report, and all other reports stay.
    """
    touched = new_history.join(latest, "query_key").filter(F.col("search_query") == F.col("phrase"))
    results = scoring.analyze(touched.drop("query_key", "phrase", "asked_at"))
    fresh = reports.build_reports(results).drop("written_at").join(
        latest.select("query_key", "asked_at"), "query_key"
    ).withColumnRenamed("asked_at", "written_at")
    kept = reports_table.join(fresh.select("query_key"), "query_key", "left_anti")
    return kept.unionByName(fresh.select(*reports_table.columns))


def refresh(
    requests_batch: DataFrame,
    responses_batch: DataFrame,
    history_table: DataFrame,
    reports_table: DataFrame,
    keep: int = history.KEEP,
) -> tuple[DataFrame, DataFrame]:
    """Serve a batch of search requests; return the new history and reports.

    Accepts the batch's valid search phrases, ingests their saved responses
    into the retained history (``refresh_history``), then re-scores the
    touched keys and replaces their reports (``refresh_reports``).  Both
    results are lazy and the reports depend on the history: write the
    history first and pass its stored copy on, and write both to new
    locations, never over the inputs, since retrying from the same inputs
    would append twice.
    """
    latest = requested_phrases(requests_batch)
    new_history = refresh_history(latest, responses_batch, history_table, keep)
    return new_history, refresh_reports(latest, new_history, reports_table)


def refresh_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the logged search requests as one batch and return the new report table.

    The new history is written as a snapshot first and the reports are
    computed from that stored copy, so ingest and retention run once; the
    reports are then written as a snapshot too, and the returned frame
    scans them.
    """
    latest = persist_and_read(requested_phrases(search_requests(spark, folder)), "requested")
    new_history = persist_and_read(
        refresh_history(latest, responses(spark, folder), listings(spark, folder)), "history"
    )
    return persist_and_read(refresh_reports(latest, new_history, stored_reports(spark, folder)), "reports")


def search_replies(spark: SparkSession, folder: str) -> DataFrame:
    """What each valid search request gets back: its phrase's fresh report, or no results.

    The logged searches are served as one batch first (``refresh_searches``).
    ``status`` is ``ok`` or ``no results``; a phrase has no results if neither
    its history nor its saved responses hold a usable price and no earlier
    report exists.  One row per valid request, repeated phrases included.
    """
    asked = requests.valid_searches(search_requests(spark, folder)).select(
        "request_id", "requested_at", "query_key"
    )
    store = refresh_searches(spark, folder).filter(F.size("results") > 0).select(
        F.col("query_key").alias("_key"), "total_listings", "results", "written_at"
    )
    joined = asked.join(store, F.col("query_key") == F.col("_key"), "left")
    status = F.when(F.col("_key").isNotNull(), F.lit("ok")).otherwise(F.lit("no results"))
    return joined.select(
        "request_id", "requested_at", "query_key", status.alias("status"), "total_listings", "results", "written_at"
    )


def refresh_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit a batch refresh: per key, retained rows it adds and rows it pushes out.

    Compares the retained history before the refresh (the listings,
    retained) with the history the refresh would write, as multisets of
    rows: repeated rows count each time.  Both sides are counted per key
    and row first, so no key's rows are gathered in one task.  Keys the
    refresh does not change are absent.
    """
    before = history.retain_latest(listings(spark, folder))
    latest = requested_phrases(search_requests(spark, folder))
    after = refresh_history(latest, responses(spark, folder), listings(spark, folder))
    cols = before.columns

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))

    old, new = counted(before, "_old"), counted(after, "_new")
    cond = None
    for c in cols:
        eq = old[c].eqNullSafe(new[c])
        cond = eq if cond is None else cond & eq
    both = old.join(new, cond, "full_outer").select(
        F.coalesce(old["query_key"], new["query_key"]).alias("query_key"),
        F.coalesce(old["search_query"], new["search_query"]).alias("_phrase"),
        F.coalesce("_old", F.lit(0)).alias("_old"), F.coalesce("_new", F.lit(0)).alias("_new"),
    )
    per_key = both.groupBy("query_key").agg(
        F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))).alias("removed"),
        F.sum(F.least("_old", "_new")).alias("kept"),
    )
    changed = per_key.filter((F.col("added") > 0) | (F.col("removed") > 0))
    return changed.select(
        "query_key", *[F.col(c).cast("long").alias(c) for c in ("added", "removed", "kept")]
    )


def reports_of_history(retained: DataFrame) -> DataFrame:
    """One report per phrase key of a retained history, for the spelling searched last."""
    chosen = reports.latest_spellings(retained)
    phrases = chosen.select(F.col("query").alias("_q"))
    rows = retained.join(phrases, F.col("search_query") == F.col("_q"), "left_semi")
    return reports.build_reports(scoring.analyze(rows)).drop("written_at").join(
        chosen.select("query_key", "written_at"), "query_key"
    )


def phrase_reports(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rebuild the report store from the retained listing history.

    One nested report per phrase key, for the spelling searched last (its
    newest listing), with the best offers in deal order and the time of
    that newest listing.  The reports are written as one table sorted by
    key, a new snapshot in the work folder, which is what a store of many
    keys needs.  ``store`` additionally exports one JSON document per key
    there, replacing only those keys, as a file-per-key store expects.
    """
    history_rows = persist_and_read(history.retain_latest(listings(spark, folder)), "history").drop("query_key")
    table = persist_and_read(reports_of_history(history_rows).sortWithinPartitions("query_key"), "report_table")
    if store is not None:
        write_reports(table, store)
    return table


# SQL statements of the same results, for the checks.

CLEAN_SQL = CLEAN_PHRASE_SQL
CLEAN_KEY_SQL = f"lower(replace({CLEAN_SQL}, ' ', '_'))"

VALIDATE_SEARCH_REQUESTS_SQL = f"""
SELECT request_id, endpoint, {CLEAN_SQL} AS clean_phrase,
       CASE WHEN length({CLEAN_SQL}) >= 2 THEN {CLEAN_KEY_SQL} END AS query_key,
       coalesce(length({CLEAN_SQL}) >= 2, false) AS valid
FROM search_requests WHERE endpoint IN ('search', 'cached')
"""

LOOKUP_CACHED_REPORTS_SQL = f"""
SELECT r.request_id, {CLEAN_KEY_SQL} AS query_key, s.query_key IS NOT NULL AS found,
       s.query, s.total_listings, s.written_at
FROM search_requests r LEFT JOIN stored_reports s ON s.query_key = {CLEAN_KEY_SQL}
WHERE r.endpoint = 'cached'
"""

TRACKED_PHRASES_SQL = """
SELECT query_key, replace(query_key, '_', ' ') AS product FROM stored_reports WHERE query_key <> 'all'
"""

STALE_REPORTS_SQL = f"""
WITH h AS (SELECT {key_sql('search_query')} AS query_key, observed_at FROM offer_listings
           WHERE observed_at IS NOT NULL)
SELECT s.query_key, s.written_at, max(h.observed_at) AS latest_observed,
       sum(CASE WHEN h.observed_at > s.written_at THEN 1 ELSE 0 END)::BIGINT AS newer_rows
FROM stored_reports s JOIN h ON h.query_key = s.query_key
WHERE s.query_key <> 'all'
GROUP BY s.query_key, s.written_at HAVING newer_rows > 0
"""

REPORT_DRIFT_SQL = f"""
WITH rep AS (SELECT * FROM stored_reports WHERE query_key <> 'all'),
st AS (SELECT query_key, r.platform AS platform, min(r.price) AS stored_price
       FROM (SELECT query_key, unnest(results) AS r FROM rep) GROUP BY ALL),
v AS (SELECT * FROM offer_listings WHERE {VALID_SQL}),
fr AS (SELECT rep.query_key, coalesce(v.platform, '') AS platform, min(v.price) AS fresh_price
       FROM v JOIN rep ON v.search_query = rep.query GROUP BY ALL)
SELECT coalesce(st.query_key, fr.query_key) AS query_key, coalesce(st.platform, fr.platform) AS platform,
       stored_price, fresh_price, fresh_price - stored_price AS change
FROM st FULL OUTER JOIN fr ON st.query_key = fr.query_key AND st.platform = fr.platform
"""

REQUEST_VOLUME_HOURLY_SQL = """
SELECT endpoint, date_trunc('hour', requested_at) AS hour, count(*) AS requests
FROM search_requests GROUP BY ALL
"""

VALID_SEARCHES_SQL = f"""
SELECT *, {CLEAN_KEY_SQL} AS query_key FROM search_requests
WHERE endpoint = 'search' AND length({CLEAN_SQL}) >= 2
"""

TOP_REQUESTED_PHRASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, query_key) AS INTEGER) AS rank,
       query_key, count(*) AS requests
FROM ({VALID_SEARCHES_SQL}) GROUP BY query_key
ORDER BY requests DESC, query_key LIMIT {TOP_PHRASES}
"""

CACHE_HIT_RATE_DAILY_SQL = f"""
WITH l AS (
  SELECT CAST(r.requested_at AS DATE) AS day, s.query_key IS NOT NULL AS found
  FROM search_requests r LEFT JOIN stored_reports s ON s.query_key = {CLEAN_KEY_SQL}
  WHERE r.endpoint = 'cached')
SELECT day, count(*) AS requests, sum(CASE WHEN found THEN 1 ELSE 0 END)::BIGINT AS hits,
       sum(CASE WHEN found THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM l GROUP BY day
"""

UNANSWERED_SEARCHES_SQL = f"""
SELECT request_id, query_key, requested_at FROM ({VALID_SEARCHES_SQL}) q
WHERE query_key NOT IN (SELECT {key_sql('search_query')} FROM offer_listings WHERE search_query IS NOT NULL)
  AND query_key NOT IN (SELECT query_key FROM stored_reports)
"""

_ENTRY_ORDER = ", ".join(c for c in RESULT_COLUMNS if c != "deal_score")
PHRASE_REPORTS_SQL = f"""
WITH kept AS MATERIALIZED ({retain_sql(KEYED_LISTINGS_SQL)}),
offer_listings AS (SELECT * FROM kept),
sp AS (SELECT search_query, max(observed_at) AS seen FROM offer_listings
            WHERE search_query IS NOT NULL GROUP BY search_query),
k AS (SELECT *, {key_sql('search_query')} AS query_key,
             row_number() OVER (PARTITION BY {key_sql('search_query')}
                                ORDER BY seen IS NULL, seen DESC, search_query DESC) AS rn,
             max(seen) OVER (PARTITION BY {key_sql('search_query')}) AS written_at
      FROM sp),
pick AS (SELECT query_key, search_query AS query, written_at FROM k WHERE rn = 1),
{BEST_OFFERS_CTE.format(phrase_filter="AND search_query IN (SELECT query FROM pick)")}
SELECT p.query_key, p.query, count(*) AS total_listings,
       list(struct_pack({", ".join(f"{c} := r.{c}" for c in RESULT_COLUMNS)})
            ORDER BY r.deal_score DESC, {", ".join("r." + c for c in RESULT_COLUMNS if c != "deal_score")})
         AS results,
       p.written_at
FROM r JOIN pick p ON r.search_query = p.query
GROUP BY p.query_key, p.query, p.written_at
"""

def _refresh_history_changes_sql() -> str:
    before = retain_sql(KEYED_LISTINGS_SQL)
    after = retain_sql(
        f"""{KEYED_LISTINGS_SQL}
UNION ALL BY NAME
SELECT * REPLACE (CAST(date AS VARCHAR) AS date) FROM ({INGEST_RESPONSES_SQL}) n
WHERE query_key IN (SELECT DISTINCT query_key FROM ({VALID_SEARCHES_SQL}))"""
    )
    return f"""
WITH o AS (SELECT *, count(*) AS n FROM ({before}) GROUP BY ALL),
w AS (SELECT *, count(*) AS n FROM ({after}) GROUP BY ALL),
j AS (SELECT coalesce(o.query_key, w.query_key) AS query_key, coalesce(o.n, 0) AS old_n,
             coalesce(w.n, 0) AS new_n
      FROM o FULL OUTER JOIN w ON {" AND ".join(f"o.{c} IS NOT DISTINCT FROM w.{c}" for c in RETAINED_COLUMNS)}),
k AS (SELECT query_key, sum(greatest(new_n - old_n, 0))::BIGINT AS added,
             sum(greatest(old_n - new_n, 0))::BIGINT AS removed, sum(least(old_n, new_n))::BIGINT AS kept
      FROM j GROUP BY query_key)
SELECT * FROM k WHERE added > 0 OR removed > 0
"""


REFRESH_HISTORY_CHANGES_SQL = _refresh_history_changes_sql()
