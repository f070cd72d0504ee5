"""Intake and data-quality audits over the raw crawl lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.counts import parse_count_text
from marquee.functions.text import missing, scrub_count_text, scrub_sql
from marquee.operators.conform import keys_read
from marquee.plans.specs import CRAWL_SPECS, FOLDER_ROUTES, INDEX_KEYS
from marquee.sources.crawl import OK, parse_crawl

COUNT_FIELD = r"(_counts|_count)$|^(sp_plays|play_amount|today_piaofang|total_piaofang)$"


def routed_flag(folder: Column, site: Column) -> Column:
    """True when the site is a route of the folder's job; folders without a site filter take any."""
    expr = None
    for f, routes in FOLDER_ROUTES.items():
        ok = F.lit(True) if routes is None else site.isin(list(routes))
        expr = F.when(folder == f, ok) if expr is None else expr.when(folder == f, ok)
    return expr.otherwise(F.lit(False))


def crawl_intake(crawl: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every crawl line with its status (ok, no_site, bad_json), scrubbed site and routing."""
    parsed = parse_crawl(crawl, [], keep_line=keep_line)
    ok = F.col("status") == OK
    cols = [
        "line_id", "folder", "dt", "status",
        F.when(ok, F.col("site")).alias("site"),
        F.when(ok, routed_flag(F.col("folder"), F.col("site"))).alias("routed"),
    ]
    if keep_line:
        cols += ["fetched_at", "line"]
    return parsed.select(*cols)


def late_before_month(fetched_at: Column, dt: Column) -> Column:
    """Fetched before the first day of the line's ``dt`` month."""
    return fetched_at < F.to_date(dt, "yyyyMMdd").cast("timestamp_ntz")


def site_volume_by_month(crawl: DataFrame) -> DataFrame:
    """Lines, distinct lines and late lines per folder, routed site and month.

    Distinct lines are counted on a SHA-256 digest of the text, which stands for exact text
    equality and keeps long lines out of the shuffle.
    """
    intake = crawl_intake(crawl, keep_line=True).where((F.col("status") == OK) & F.col("routed"))
    return intake.groupBy("folder", "site", "dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.sha2("line", 256)).alias("distinct_lines"),
        F.count(F.when(late_before_month(F.col("fetched_at"), F.col("dt")), 1)).alias("late"),
    )


def count_parse_audit(crawl: DataFrame) -> DataFrame:
    """Per folder, site and count field: absent, blank, parsed and failed values.

    Fields are found in the data itself: each kept object's keys are listed, so a new count
    field shows up without changing the job. The four numbers add up to the kept lines.
    """
    kept = parse_crawl(crawl.select("folder", "line"), [], keep_document=True).where(F.col("status") == OK)
    entries = F.map_entries(F.col("document").cast("map<string,variant>"))
    # One entry without a key stands for the line itself, so the same aggregate counts the lines.
    marked = F.concat(F.array(F.lit(None)), entries)
    pairs = kept.select("folder", "site", F.explode(marked).alias("_e")).select(
        "folder", "site", F.col("_e.key").alias("field"), F.col("_e.value").alias("value")
    )
    counts = pairs.where(F.col("field").isNull() | F.col("field").rlike(COUNT_FIELD))
    text = missing(F.col("value").cast("string"))
    s = scrub_count_text(text)
    state = (F.when(s.isNull() | (s == ""), F.lit("blank"))
             .when(parse_count_text(s).isNotNull(), F.lit("parsed"))
             .otherwise(F.lit("failed")))
    per = counts.groupBy("folder", "site", "field").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(state == "blank", 1)).alias("blank"),
        F.count(F.when(state == "parsed", 1)).alias("parsed"),
        F.count(F.when(state == "failed", 1)).alias("failed"),
    )
    lines = F.max(F.when(F.col("field").isNull(), F.col("_n"))).over(Window.partitionBy("folder", "site"))
    return per.withColumn("_lines", lines).where(F.col("field").isNotNull()).select(
        "folder", "site", "field",
        (F.col("_lines") - F.col("blank") - F.col("parsed") - F.col("failed")).alias("absent"),
        "blank", "parsed", "failed",
    )


def expected_keys(spark: SparkSession) -> DataFrame:
    """The keys that the cleaning rules read, as ``folder, route, keys``; where a folder takes any site,
    its one row has the route ``''``."""
    rows = [("index_mark", "", INDEX_KEYS)]
    for spec in CRAWL_SPECS.values():
        keys = keys_read(spec)
        rows += [(spec.folder, site, keys[product]) for site, product in (spec.routes or {"": spec.fixed_product}).items()]
    return spark.createDataFrame(rows, "folder string, route string, keys array<string>")


def crawled_keys(crawl: DataFrame) -> DataFrame:
    """``folder, site, dt, key, lines, types``: on how many routed lines a key stands, and the JSON types of
    its values. A row without a key counts the lines themselves."""
    parsed = parse_crawl(crawl.select("folder", "dt", "line"), [], keep_document=True)
    kept = parsed.where((F.col("status") == OK) & routed_flag(F.col("folder"), F.col("site")))
    entries = F.concat(F.array(F.lit(None)), F.map_entries(F.col("document").cast("map<string,variant>")))
    pairs = kept.select("folder", "site", "dt", F.explode(entries).alias("_e"))
    # Spark names a value's schema, such as ARRAY<STRING>; all that is neither of these names is a number.
    schema = F.regexp_extract(F.coalesce(F.schema_of_variant("_e.value"), F.lit("VOID")), "^[A-Z]+", 0)
    names = {"ARRAY": "array", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "STRING": "string"}
    kind = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), schema), F.lit("number"))
    return pairs.groupBy("folder", "site", "dt", F.col("_e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set(kind)).alias("types"))


def schema_drift_report(counted: DataFrame) -> DataFrame:
    """Keys of ``crawled_keys`` that the cleaning rules do not know, no longer find, or find with numbers,
    booleans or objects in place of text; with the last earlier month that had the key."""
    months = counted.where("key is null").select("folder", "site", "dt", F.col("lines").alias("site_lines"))
    any_site = F.col("folder").isin([folder for folder, routes in FOLDER_ROUTES.items() if routes is None])
    known = months.withColumn("route", F.when(any_site, "").otherwise(F.col("site"))).join(
        expected_keys(counted.sparkSession), ["folder", "route"]).select(
        "folder", "site", "dt", F.explode("keys").alias("key"), F.lit(True).alias("expected"))
    keys = counted.where("key is not null").join(known, ["folder", "site", "dt", "key"], "full")
    earlier = Window.partitionBy("folder", "site", "key").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.last(F.when(F.col("lines").isNotNull(), F.col("dt")), True).over(earlier)
    finding = (F.when(F.col("expected").isNull(), "unknown").when(F.col("lines").isNull(), "missing")
               .when(F.arrays_overlap("types", F.array(*map(F.lit, ["number", "boolean", "object"]))), "retyped"))
    found = keys.withColumn("last_seen", seen).withColumn("finding", finding).where("finding is not null")
    return found.join(months, ["folder", "site", "dt"]).select(
        "folder", "site", "dt", "key", "finding", F.coalesce("lines", F.lit(0)).alias("lines"), "site_lines",
        F.coalesce("types", F.array().cast("array<string>")).alias("types"), "last_seen")


def duplicate_line_audit(crawl: DataFrame) -> DataFrame:
    """Lines that recur verbatim within a folder and month, with their fetch span."""
    return (
        crawl.groupBy("folder", "dt", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("fetched_at").alias("first_fetch"),
             F.max("fetched_at").alias("last_fetch"))
        .where(F.col("copies") > 1)
    )


def late_line_audit(crawl: DataFrame) -> DataFrame:
    """Per folder and month: lines fetched before the month, after it, or at an unknown time."""
    month = F.to_date("dt", "yyyyMMdd")
    nxt = F.add_months(month, 1).cast("timestamp_ntz")
    return crawl.groupBy("folder", "dt").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(late_before_month(F.col("fetched_at"), F.col("dt")), 1)).alias("late"),
        F.count(F.when(F.col("fetched_at") >= nxt, 1)).alias("after"),
        F.count(F.when(F.col("fetched_at").isNull(), 1)).alias("unknown"),
    )


# DuckDB statement of what the duplicate-line audit returns, over the stored crawl_lines table.
DUPLICATE_LINES_SQL = """
SELECT folder, dt, line, count(*) AS copies, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM crawl_lines
GROUP BY folder, dt, line
HAVING count(*) > 1
"""

# DuckDB statement of what the late-line audit returns, over the stored crawl_lines table.
LATE_LINES_SQL = """
SELECT folder, dt, count(*) AS total,
       count(*) FILTER (WHERE fetched_at < date_trunc('month', strptime(dt, '%Y%m%d'))) AS late,
       count(*) FILTER (WHERE fetched_at >= date_trunc('month', strptime(dt, '%Y%m%d')) + INTERVAL 1 MONTH)
           AS after,
       count(*) FILTER (WHERE fetched_at IS NULL) AS unknown
FROM crawl_lines
GROUP BY folder, dt
"""


def _routed_sql() -> str:
    cases = []
    for folder, routes in FOLDER_ROUTES.items():
        test = "true" if routes is None else "site IN (" + ", ".join(f"'{r}'" for r in routes) + ")"
        cases.append(f"WHEN folder = '{folder}' THEN {test}")
    return "CASE " + " ".join(cases) + " ELSE false END"


# DuckDB statement of what crawl intake returns for every line: a line is well formed when the
# whole untrimmed text is one JSON object; its site is site_name scrubbed by the text rule; it is
# routed when that site is one its folder's job takes (the box office and index jobs take any).
CRAWL_INTAKE_SQL = f"""
WITH framed AS (
    SELECT line_id, folder, dt, line,
           CASE WHEN line LIKE '{{%}}' THEN json_valid(line) ELSE false END AS valid
    FROM crawl_lines
), objects AS (
    SELECT line_id, folder, dt, line,
           CASE WHEN valid THEN json_type(line) = 'OBJECT' ELSE false END AS well_formed
    FROM framed
), parsed AS (
    SELECT line_id, folder, dt, well_formed,
           CASE WHEN well_formed
                THEN nullif({scrub_sql("nullif(json_extract_string(line, '$.site_name'), '[\"\"]')",
                                       " \\t\\x{00A0}", "")}, '') END AS site
    FROM objects
)
SELECT line_id, folder, dt,
       CASE WHEN NOT well_formed THEN 'bad_json' WHEN site IS NULL THEN 'no_site' ELSE 'ok' END AS status,
       site,
       CASE WHEN well_formed AND site IS NOT NULL THEN {_routed_sql()} END AS routed
FROM parsed
"""


# DuckDB statement of the monthly site volume: routed, well-formed lines per folder, site and month.
SITE_VOLUME_SQL = f"""
WITH intake AS ({CRAWL_INTAKE_SQL})
SELECT i.folder, i.site, i.dt, count(*) AS lines, count(DISTINCT c.line) AS distinct_lines,
       count(*) FILTER (WHERE c.fetched_at < date_trunc('month', strptime(i.dt, '%Y%m%d'))) AS late
FROM intake i JOIN crawl_lines c USING (line_id)
WHERE i.status = 'ok' AND i.routed
GROUP BY i.folder, i.site, i.dt
"""
