"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the input tables registered as views
under their own names (``event_records``, ``event_updates``,
``district_bounds``).  The tests run them in DuckDB on small data and compare
with the Spark jobs.  The spatial step is written independently of the Spark
operator: a range join of points to every ring edge spanning their latitude,
with exact decimal arithmetic.
"""

from __future__ import annotations

# Numeric fields that become null when NaN, as in the extract.
_NAN_FREE = """
    CASE WHEN isnan(ActionGeo_Lat) THEN NULL ELSE ActionGeo_Lat END AS ActionGeo_Lat,
    CASE WHEN isnan(ActionGeo_Long) THEN NULL ELSE ActionGeo_Long END AS ActionGeo_Long,
    CASE WHEN isnan(GoldsteinScale) THEN NULL ELSE GoldsteinScale END AS GoldsteinScale"""

_DATE_OF_KEY = """CASE WHEN length(CAST(SQLDATE AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) END"""

_QUALIFIES = """ActionGeo_CountryCode = 'ID'
    AND (starts_with(EventCode, '14') OR starts_with(EventCode, '18') OR starts_with(EventCode, '19'))
    AND SQLDATE >= 20240701"""

# Newest version of every event id across the event table and its updates.
MERGED_EVENTS_CTE = """merged AS (
  SELECT * EXCLUDE (src, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC, src DESC) AS rn
    FROM (SELECT *, 0 AS src FROM event_records UNION ALL SELECT *, 1 AS src FROM event_updates))
  WHERE rn = 1)"""


def _clean_ctes(source: str) -> str:
    """CTEs raw, located, dedup, edges, pts, inside, clean and enriched over ``source``."""
    return f"""
raw AS (
  SELECT * FROM (
    SELECT SQLDATE, EventCode, ActionGeo_FullName,{_NAN_FREE},
           NumMentions, NumSources, {_DATE_OF_KEY} AS date
    FROM {source}
    WHERE {_QUALIFIES})
  WHERE date IS NOT NULL),
located AS (
  SELECT * FROM raw
  WHERE ActionGeo_Lat IS NOT NULL AND ActionGeo_Long IS NOT NULL
    AND ActionGeo_Lat BETWEEN -11 AND 6 AND ActionGeo_Long BETWEEN 95 AND 141),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long
      ORDER BY NumSources DESC NULLS LAST, NumMentions DESC NULLS LAST,
               GoldsteinScale ASC NULLS LAST, ActionGeo_FullName ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long) AS group_rows,
         sum(NumMentions) OVER (PARTITION BY SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long) AS group_mentions
  FROM located),
dedup AS (SELECT * EXCLUDE (rn, group_rows, group_mentions) FROM ranked WHERE rn = 1),
parts AS (SELECT ADM2_PCODE, unnest(geometry) AS part FROM district_bounds),
rings AS (SELECT ADM2_PCODE, unnest(part) AS ring FROM parts),
closed AS (
  SELECT ADM2_PCODE,
         CASE WHEN len(ring) > 0 AND ring[len(ring)] IS DISTINCT FROM ring[1]
              THEN list_append(ring, ring[1]) ELSE ring END AS ring
  FROM rings),
edge_idx AS (SELECT ADM2_PCODE, ring, unnest(range(1, len(ring))) AS i FROM closed WHERE len(ring) >= 2),
edges AS (
  SELECT ADM2_PCODE,
         CAST(ring[i][1] AS DECIMAL(18, 7)) AS x1, CAST(ring[i][2] AS DECIMAL(18, 7)) AS y1,
         CAST(ring[i + 1][1] AS DECIMAL(18, 7)) AS x2, CAST(ring[i + 1][2] AS DECIMAL(18, 7)) AS y2
  FROM edge_idx),
pts AS (
  SELECT ActionGeo_Lat, ActionGeo_Long, count(*) AS events,
         CAST(ActionGeo_Long AS DECIMAL(18, 7)) AS px, CAST(ActionGeo_Lat AS DECIMAL(18, 7)) AS py
  FROM located GROUP BY ActionGeo_Lat, ActionGeo_Long),
pairs AS (
  SELECT p.ActionGeo_Lat, p.ActionGeo_Long, e.ADM2_PCODE,
         (e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1) AS cr,
         e.x1, e.y1, e.x2, e.y2, p.px, p.py
  FROM pts p JOIN edges e ON p.py >= least(e.y1, e.y2) AND p.py <= greatest(e.y1, e.y2)),
inside AS (
  SELECT ActionGeo_Lat, ActionGeo_Long, ADM2_PCODE
  FROM pairs
  GROUP BY ActionGeo_Lat, ActionGeo_Long, ADM2_PCODE
  HAVING sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND ((cr > 0 AND y2 > y1) OR (cr < 0 AND y2 < y1))
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or(cr = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2))),
clean AS (
  SELECT d.SQLDATE, d.EventCode, d.ActionGeo_FullName, d.ActionGeo_Lat, d.ActionGeo_Long,
         d.GoldsteinScale, d.NumMentions, d.NumSources, d.date,
         b.ADM2_EN, b.ADM2_PCODE, b.ADM1_EN, b.ADM1_PCODE
  FROM dedup d
  LEFT JOIN (inside i JOIN district_bounds b ON i.ADM2_PCODE = b.ADM2_PCODE)
    ON d.ActionGeo_Lat = i.ActionGeo_Lat AND d.ActionGeo_Long = i.ActionGeo_Long),
enriched AS (
  SELECT *, CAST(date_trunc('week', date) AS DATE) AS week,
         NumMentions * abs(GoldsteinScale) AS intensity,
         coalesce(ADM2_EN, 'Unknown') AS district_name,
         coalesce(ADM1_EN, 'Unknown') AS province_name,
         coalesce(ADM2_PCODE, 'UNKNOWN') AS pcode,
         substr(EventCode, 1, 2) AS event_family
  FROM clean)"""


_BASE = "WITH" + _clean_ctes("event_records")
_MERGED_BASE = "WITH " + MERGED_EVENTS_CTE + "," + _clean_ctes("merged")

_MEASURES = """round_even(coalesce(sum(intensity), 0.0), 2) AS total_intensity,
       count(intensity) AS event_count,
       round_even(avg(GoldsteinScale), 3) AS mean_goldstein,
       round_even(coalesce(sum(intensity), 0.0) / nullif(count(intensity), 0), 3) AS intensity_per_event"""

_WEEKLY = f"weekly AS (SELECT week, province_name, {_MEASURES} FROM enriched GROUP BY week, province_name)"
_AXIS = "axis AS (SELECT CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS position, week FROM (SELECT DISTINCT week FROM weekly))"
_NATIONAL = """national AS (SELECT week, round_even(sum(total_intensity), 2) AS intensity,
  CAST(sum(event_count) AS BIGINT) AS events FROM weekly GROUP BY week)"""
_SUMMARY = f"""summary AS (SELECT pcode, district_name, province_name, {_MEASURES}
  FROM enriched GROUP BY pcode, district_name, province_name)"""
_ANCHOR = "anchor AS (SELECT max(date) AS a FROM enriched)"


def _comparison(keys: str) -> str:
    return f"""SELECT {keys},
       round_even(coalesce(sum(CASE WHEN cur THEN intensity END), 0.0), 2) AS curr_intensity,
       count(CASE WHEN cur THEN intensity END) AS curr_events,
       round_even(coalesce(sum(CASE WHEN prv THEN intensity END), 0.0), 2) AS prev_intensity,
       count(CASE WHEN prv THEN intensity END) AS prev_events,
       round_even(coalesce(sum(CASE WHEN cur THEN intensity END), 0.0)
                  - coalesce(sum(CASE WHEN prv THEN intensity END), 0.0), 2) AS intensity_change
FROM (SELECT e.*, (e.date > a.a - 30 AND e.date <= a.a) AS cur,
             (e.date > a.a - 60 AND e.date <= a.a - 30) AS prv
      FROM enriched e, anchor a) w
WHERE cur OR prv
GROUP BY {keys}"""


_TREND = """CASE WHEN p = 0 THEN (CASE WHEN c > 0 THEN 'up' ELSE 'flat' END)
            WHEN c / p > 1.15 THEN 'up' WHEN c / p < 0.85 THEN 'down' ELSE 'flat' END"""

EXTRACT_EVENTS_SQL = _BASE + "\nSELECT * FROM raw"

EXTRACT_FUNNEL_SQL = f"""
WITH f AS (
  SELECT count(*) AS source,
         count(*) FILTER (WHERE ActionGeo_CountryCode = 'ID') AS country,
         count(*) FILTER (WHERE ActionGeo_CountryCode = 'ID' AND (starts_with(EventCode, '14')
             OR starts_with(EventCode, '18') OR starts_with(EventCode, '19'))) AS family,
         count(*) FILTER (WHERE {_QUALIFIES}) AS lookback,
         count(*) FILTER (WHERE {_QUALIFIES} AND {_DATE_OF_KEY} IS NOT NULL) AS valid_date
  FROM event_records)
SELECT 'source' AS stage, 1 AS stage_order, source AS rows FROM f
UNION ALL SELECT 'country', 2, country FROM f
UNION ALL SELECT 'family', 3, family FROM f
UNION ALL SELECT 'lookback', 4, lookback FROM f
UNION ALL SELECT 'valid_date', 5, valid_date FROM f"""

DATE_SPAN_SQL = _BASE + """
SELECT min(date) AS earliest, max(date) AS latest, CAST(max(date) - min(date) AS INTEGER) AS days FROM raw"""

DISTINCT_CODES_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY EventCode) AS INTEGER) AS position, EventCode
FROM (SELECT DISTINCT EventCode FROM raw WHERE EventCode IS NOT NULL)"""

NULL_PROFILE_SQL = _BASE + """
SELECT c AS "column", n AS nulls, t AS rows FROM (
  SELECT count(*) AS t,
    count(*) FILTER (WHERE SQLDATE IS NULL) AS SQLDATE, count(*) FILTER (WHERE EventCode IS NULL) AS EventCode,
    count(*) FILTER (WHERE ActionGeo_FullName IS NULL) AS ActionGeo_FullName,
    count(*) FILTER (WHERE ActionGeo_Lat IS NULL) AS ActionGeo_Lat,
    count(*) FILTER (WHERE ActionGeo_Long IS NULL) AS ActionGeo_Long,
    count(*) FILTER (WHERE GoldsteinScale IS NULL) AS GoldsteinScale,
    count(*) FILTER (WHERE NumMentions IS NULL) AS NumMentions,
    count(*) FILTER (WHERE NumSources IS NULL) AS NumSources,
    count(*) FILTER (WHERE date IS NULL) AS date
  FROM raw) UNPIVOT (n FOR c IN (SQLDATE, EventCode, ActionGeo_FullName, ActionGeo_Lat, ActionGeo_Long,
                                 GoldsteinScale, NumMentions, NumSources, date))"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH lags AS (
  SELECT CAST(CAST(strptime(substr(CAST(DATEADDED AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) - {_DATE_OF_KEY} AS INTEGER) AS lag_days
  FROM event_records WHERE {_QUALIFIES} AND {_DATE_OF_KEY} IS NOT NULL)
SELECT lag_days, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM lags GROUP BY lag_days"""

CLEAN_EVENTS_SQL = _BASE + "\nSELECT * FROM clean"

CLEANING_FUNNEL_SQL = _BASE + """
SELECT 'load' AS stage, 1 AS stage_order, (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 'null_drop', 2, (SELECT count(*) FROM raw WHERE ActionGeo_Lat IS NOT NULL AND ActionGeo_Long IS NOT NULL)
UNION ALL SELECT 'box', 3, (SELECT count(*) FROM located)
UNION ALL SELECT 'dedup', 4, (SELECT count(*) FROM dedup)
UNION ALL SELECT 'spatial_join', 5, (SELECT count(*) FROM clean)"""

MATCH_RATE_SQL = _BASE + """
SELECT count(*) AS total, count(ADM2_PCODE) AS matched, count(*) - count(ADM2_PCODE) AS unmatched FROM clean"""

DUPLICATE_REPORT_SQL = _BASE + """
SELECT SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long, group_rows AS rows,
       NumSources AS kept_sources, NumMentions AS kept_mentions,
       CAST(coalesce(group_mentions, 0) - coalesce(NumMentions, 0) AS BIGINT) AS dropped_mentions
FROM ranked WHERE rn = 1 AND group_rows >= 2"""

DISTRICT_POINT_LOOKUP_SQL = _BASE + """
SELECT p.ActionGeo_Lat, p.ActionGeo_Long,
       coalesce(list_sort(i.pcodes), CAST([] AS VARCHAR[])) AS pcodes,
       CAST(coalesce(len(i.pcodes), 0) AS INTEGER) AS districts, p.events
FROM pts p LEFT JOIN (SELECT ActionGeo_Lat, ActionGeo_Long, list(ADM2_PCODE) AS pcodes
                      FROM inside GROUP BY ActionGeo_Lat, ActionGeo_Long) i
  ON p.ActionGeo_Lat = i.ActionGeo_Lat AND p.ActionGeo_Long = i.ActionGeo_Long"""

UNMATCHED_LOCATIONS_SQL = _BASE + """
SELECT ActionGeo_FullName, ActionGeo_Lat, ActionGeo_Long, count(*) AS events
FROM clean WHERE ADM2_PCODE IS NULL GROUP BY ActionGeo_FullName, ActionGeo_Lat, ActionGeo_Long"""

OVERLAP_MATCHES_SQL = _BASE + """
SELECT SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long, CAST(count(*) AS INTEGER) AS districts,
       list_sort(list(ADM2_PCODE)) AS pcodes
FROM clean WHERE ADM2_PCODE IS NOT NULL
GROUP BY SQLDATE, EventCode, ActionGeo_Lat, ActionGeo_Long HAVING count(*) >= 2"""

ENRICH_EVENTS_SQL = _BASE + "\nSELECT * FROM enriched"

WEEKLY_PROVINCE_INDEX_SQL = _BASE + f",\n{_WEEKLY}\nSELECT * FROM weekly"

DISTRICT_SUMMARY_SQL = _BASE + f",\n{_SUMMARY}\nSELECT * FROM summary"

WEEKLY_DISTRICT_INDEX_SQL = _BASE + f"""
SELECT week, pcode, district_name, province_name, {_MEASURES}
FROM enriched GROUP BY week, pcode, district_name, province_name"""

PROVINCE_SUMMARY_SQL = _BASE + f"""
SELECT province_name, {_MEASURES} FROM enriched GROUP BY province_name"""

WEEKLY_PROVINCE_FAMILY_INDEX_SQL = _BASE + f"""
SELECT week, province_name, event_family, {_MEASURES}
FROM enriched GROUP BY week, province_name, event_family"""

DISTRICT_FAMILY_SUMMARY_SQL = _BASE + f"""
SELECT pcode, district_name, province_name, event_family, {_MEASURES}
FROM enriched GROUP BY pcode, district_name, province_name, event_family"""

MAP_COMPARISON_SQL = _BASE + f",\n{_ANCHOR}\n" + _comparison("pcode")

PROVINCE_PERIOD_COMPARISON_SQL = _BASE + f""",
{_ANCHOR},
cmp AS ({_comparison("province_name")})
SELECT *, (SELECT {_TREND} FROM (SELECT curr_intensity AS c, prev_intensity AS p)) AS trend FROM cmp"""

_COUNT_AND_INTENSITY = "count(intensity) AS count, round_even(coalesce(sum(intensity), 0.0), 2) AS intensity"

DISTRICT_WEEKLY_SQL = _BASE + f"""
SELECT week, district_name, {_COUNT_AND_INTENSITY} FROM enriched GROUP BY week, district_name"""

FAMILY_WEEKLY_SQL = _BASE + """
SELECT event_family, week, count(intensity) AS events,
       round_even(coalesce(sum(intensity), 0.0), 2) AS intensity
FROM enriched GROUP BY event_family, week"""

FAMILY_DISTRICT_WEEKLY_SQL = _BASE + f"""
SELECT event_family, week, district_name, {_COUNT_AND_INTENSITY}
FROM enriched GROUP BY event_family, week, district_name"""

_DASH = _BASE + f",\n{_WEEKLY},\n{_AXIS},\n{_NATIONAL}"

WEEK_AXIS_SQL = _DASH + "\nSELECT position, strftime(week, '%Y-%m-%d') AS week FROM axis"

NATIONAL_WEEKLY_SQL = _DASH + "\nSELECT * FROM national"

NATIONAL_TREND_SQL = _DASH + """
SELECT a.position, strftime(n.week, '%Y-%m-%d') AS week, n.intensity,
       round_even(avg(n.intensity) OVER (ORDER BY n.week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2) AS rolling4
FROM national n JOIN axis a ON a.week = n.week"""

NATIONAL_BY_FAMILY_SQL = _DASH + """,
fam AS (SELECT * FROM (VALUES ('14'), ('18'), ('19')) t(event_family)),
sparse AS (SELECT event_family, week, count(intensity) AS events, coalesce(sum(intensity), 0.0) AS intensity
           FROM enriched GROUP BY event_family, week),
dense AS (
  SELECT f.event_family, a.position, a.week, coalesce(s.events, 0) AS events, coalesce(s.intensity, 0.0) AS intensity
  FROM fam f CROSS JOIN axis a LEFT JOIN sparse s ON s.event_family = f.event_family AND s.week = a.week)
SELECT event_family, strftime(week, '%Y-%m-%d') AS week, CAST(events AS BIGINT) AS events,
       round_even(intensity, 2) AS intensity,
       round_even(avg(events) OVER w, 2) AS rolling4_count,
       round_even(avg(intensity) OVER w, 2) AS rolling4_intens
FROM dense
WINDOW w AS (PARTITION BY event_family ORDER BY position ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

NATIONAL_TREND_CHART_SQL = _DASH + """,
nat AS (SELECT week, sum(total_intensity) AS intensity FROM weekly GROUP BY week)
SELECT week, intensity,
       CASE WHEN count(intensity) OVER w = 4 THEN avg(intensity) OVER w END AS rolling4,
       avg(intensity) OVER () AS baseline,
       row_number() OVER (ORDER BY intensity DESC, week ASC) = 1 AS is_peak
FROM nat
WINDOW w AS (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

GRAND_MEAN_SQL = _DASH + "\nSELECT avg(intensity) AS grand_mean FROM national"

PEAK_WEEK_SQL = _DASH + "\nSELECT week, intensity FROM national ORDER BY intensity DESC, week ASC LIMIT 1"

_PROVINCE_DENSE = """,
provs AS (SELECT DISTINCT province_name FROM weekly),
pdense AS (
  SELECT p.province_name, a.position, a.week, coalesce(w.total_intensity, 0.0) AS total_intensity
  FROM provs p CROSS JOIN axis a LEFT JOIN weekly w ON w.province_name = p.province_name AND w.week = a.week)"""

PROVINCE_WEEK_MATRIX_SQL = _DASH + _PROVINCE_DENSE + "\nSELECT week, province_name, total_intensity FROM pdense"

PROVINCE_ROLLING_INTENSITY_SQL = _DASH + _PROVINCE_DENSE + """
SELECT province_name, week, total_intensity,
       round_even(avg(total_intensity) OVER (PARTITION BY province_name ORDER BY position
                                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2) AS rolling4
FROM pdense"""

DISTRICT_ROLLING_INTENSITY_SQL = _DASH + f""",
wd AS (SELECT week, pcode, {_MEASURES} FROM enriched GROUP BY week, pcode, district_name, province_name),
codes AS (SELECT DISTINCT pcode FROM wd),
ddense AS (
  SELECT c.pcode, a.position, a.week, coalesce(w.total_intensity, 0.0) AS total_intensity
  FROM codes c CROSS JOIN axis a LEFT JOIN wd w ON w.pcode = c.pcode AND w.week = a.week)
SELECT pcode, week, total_intensity,
       round_even(avg(total_intensity) OVER (PARTITION BY pcode ORDER BY position
                                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2) AS rolling4
FROM ddense"""

TOP_PROVINCES_SQL = _DASH + """
SELECT CAST(row_number() OVER (ORDER BY total_intensity DESC, province_name ASC) AS INTEGER) AS rank,
       province_name, total_intensity
FROM (SELECT province_name, round_even(sum(total_intensity), 2) AS total_intensity FROM weekly GROUP BY province_name)
QUALIFY rank <= 8"""


def _series(sparse: str, name: str, value: str, k: int, family: bool = False) -> str:
    part = "event_family, " if family else ""
    by = "PARTITION BY event_family " if family else ""
    fam_join = "AND s.event_family = t.event_family " if family else ""
    return f""",
sp AS ({sparse}),
tot AS (SELECT {part}{name}, sum({value}) AS total FROM sp GROUP BY {part}{name}),
top AS (SELECT *, CAST(row_number() OVER ({by}ORDER BY total DESC, {name} ASC) AS INTEGER) AS rank
        FROM tot QUALIFY rank <= {k})
SELECT {"t.event_family, " if family else ""}t.rank, t.{name} AS label,
       list(CAST(coalesce(s.{value}, 0) AS DOUBLE) ORDER BY a.position) AS data
FROM top t CROSS JOIN axis a
LEFT JOIN sp s ON s.{name} = t.{name} {fam_join}AND s.week = a.week
GROUP BY {"t.event_family, " if family else ""}t.rank, t.{name}"""


PROVINCE_SERIES_SQL = _DASH + _series("SELECT * FROM weekly", "province_name", "total_intensity", 8)

_DW = f"SELECT week, district_name, {_COUNT_AND_INTENSITY} FROM enriched GROUP BY week, district_name"
_FDW = f"SELECT event_family, week, district_name, {_COUNT_AND_INTENSITY} FROM enriched GROUP BY event_family, week, district_name"

DISTRICT_SERIES_COUNT_SQL = _DASH + _series(_DW, "district_name", "count", 25)
DISTRICT_SERIES_INTENSITY_SQL = _DASH + _series(_DW, "district_name", "intensity", 25)
FAMILY_DISTRICT_SERIES_COUNT_SQL = _DASH + _series(_FDW, "district_name", "count", 20, family=True)
FAMILY_DISTRICT_SERIES_INTENSITY_SQL = _DASH + _series(_FDW, "district_name", "intensity", 20, family=True)

TOP25_DISTRICTS_BY_COUNT_SQL = _BASE + f""",
{_SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, pcode ASC) AS INTEGER) AS rank,
       district_name, province_name, event_count
FROM summary QUALIFY rank <= 25"""

TOP25_DISTRICTS_BY_INTENSITY_SQL = _BASE + f""",
{_SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY total_intensity DESC, pcode ASC) AS INTEGER) AS rank,
       district_name, province_name, total_intensity
FROM summary QUALIFY rank <= 25"""

DISTRICT_TABLE_SQL = _BASE + f""",
{_SUMMARY},
{_ANCHOR},
cmp AS ({_comparison("pcode")}),
last7 AS (
  SELECT pcode, count(intensity) AS week_events, round_even(coalesce(sum(intensity), 0.0), 2) AS week_intensity
  FROM enriched, anchor WHERE date > a - 7 AND date <= a GROUP BY pcode),
j AS (
  SELECT s.*, coalesce(c.curr_events, 0) AS curr_events, coalesce(c.curr_intensity, 0.0) AS c,
         coalesce(c.prev_events, 0) AS prev_events, coalesce(c.prev_intensity, 0.0) AS p,
         coalesce(l.week_events, 0) AS week_events, coalesce(l.week_intensity, 0.0) AS wi
  FROM summary s LEFT JOIN cmp c ON c.pcode = s.pcode LEFT JOIN last7 l ON l.pcode = s.pcode)
SELECT CAST(row_number() OVER (ORDER BY total_intensity DESC, pcode ASC) AS INTEGER) AS position,
       district_name, province_name, event_count, round_even(total_intensity, 1) AS total_intensity,
       curr_events, round_even(c, 1) AS curr_intensity, prev_events, round_even(p, 1) AS prev_intensity,
       week_events, round_even(wi, 1) AS week_intensity, {_TREND} AS trend
FROM j"""

MAP_LOOKUP_SQL = _BASE + f""",
{_ANCHOR},
cmp AS ({_comparison("pcode")})
SELECT pcode, curr_intensity AS curr, prev_intensity AS prev, intensity_change AS change,
       curr_events AS currEv, prev_events AS prevEv FROM cmp"""

MAP_LOOKUP_BY_FAMILY_SQL = _BASE + f""",
{_ANCHOR},
cmp AS ({_comparison("event_family, pcode")})
SELECT event_family, pcode, curr_intensity AS curr, prev_intensity AS prev, intensity_change AS change,
       curr_events AS currEv, prev_events AS prevEv FROM cmp"""

DASHBOARD_META_SQL = _DASH + f""",
{_SUMMARY},
{_ANCHOR}
SELECT CAST(coalesce((SELECT sum(events) FROM national), 0) AS BIGINT) AS totalEvents,
       CAST(trunc(coalesce((SELECT sum(intensity) FROM national), 0.0)) AS BIGINT) AS totalIntensity,
       round_even((SELECT avg(intensity) FROM national), 2) AS grandMean,
       (SELECT count(*) FROM axis) AS weekCount,
       strftime((SELECT min(week) FROM axis), '%Y-%m-%d') AS dateMin,
       strftime((SELECT max(week) FROM axis), '%Y-%m-%d') AS dateMax,
       (SELECT count(*) FROM (SELECT province_name FROM weekly GROUP BY province_name
                              HAVING sum(total_intensity) > 0)) AS provinceCount,
       (SELECT count(*) FROM summary) AS districtCount,
       strftime((SELECT a FROM anchor) - 30, '%d %b %Y') AS mapCurrStart,
       strftime((SELECT a FROM anchor), '%d %b %Y') AS mapCurrEnd,
       strftime((SELECT a FROM anchor) - 60, '%d %b %Y') AS mapPrevStart,
       strftime((SELECT a FROM anchor) - 30, '%d %b %Y') AS mapPrevEnd"""

TABLE_SHAPE_SQL = _DASH + """
SELECT count(*) AS rows, 6 AS columns, count(DISTINCT week) AS weeks, count(DISTINCT province_name) AS provinces
FROM weekly"""

SUMMARY_STATISTICS_SQL = _DASH + """,
long AS (
  SELECT 'total_intensity' AS measure, CAST(total_intensity AS DOUBLE) AS x FROM weekly
  UNION ALL SELECT 'event_count', CAST(event_count AS DOUBLE) FROM weekly
  UNION ALL SELECT 'mean_goldstein', mean_goldstein FROM weekly
  UNION ALL SELECT 'intensity_per_event', intensity_per_event FROM weekly)
SELECT measure, count(x) AS count, round_even(avg(x), 3) AS mean,
       round_even(CASE WHEN count(x) >= 2 THEN stddev_samp(x) END, 3) AS std,
       round_even(min(x), 3) AS min, round_even(quantile_cont(x, 0.25), 3) AS q25,
       round_even(quantile_cont(x, 0.5), 3) AS q50, round_even(quantile_cont(x, 0.75), 3) AS q75,
       round_even(max(x), 3) AS max
FROM long GROUP BY measure"""

VALIDATE_BOUNDARIES_SQL = """
WITH rings AS (
  SELECT ADM2_PCODE, unnest(flatten(geometry)) AS ring FROM district_bounds),
per_ring AS (
  SELECT ADM2_PCODE, len(ring) AS n,
         CASE WHEN len(ring) > 0 AND ring[len(ring)] IS DISTINCT FROM ring[1] THEN 1 ELSE 0 END AS unclosed,
         (SELECT count(*) FROM range(2, len(ring) + 1) r(i) WHERE ring[i] = ring[i - 1]) AS repeats
  FROM rings),
agg AS (
  SELECT ADM2_PCODE, CAST(count(*) AS INTEGER) AS rings, CAST(sum(n) AS BIGINT) AS vertices,
         CAST(sum(unclosed) AS INTEGER) AS unclosed_rings, CAST(sum(repeats) AS INTEGER) AS repeated_vertices,
         CAST(sum(CASE WHEN n + unclosed < 4 THEN 1 ELSE 0 END) AS INTEGER) AS short_rings
  FROM per_ring GROUP BY ADM2_PCODE)
SELECT b.ADM2_PCODE, b.ADM2_EN, b.ADM1_PCODE, b.ADM1_EN, CAST(len(b.geometry) AS INTEGER) AS parts,
       coalesce(a.rings, 0) AS rings, coalesce(a.rings, 0) - CAST(len(b.geometry) AS INTEGER) AS holes,
       coalesce(a.vertices, 0) AS vertices, coalesce(a.unclosed_rings, 0) AS unclosed_rings,
       coalesce(a.repeated_vertices, 0) AS repeated_vertices, coalesce(a.short_rings, 0) AS short_rings
FROM district_bounds b LEFT JOIN agg a ON a.ADM2_PCODE = b.ADM2_PCODE"""

QUARANTINE_REPORT_SQL = f"""
SELECT SQLDATE, count(*) AS rows, list_sort(list(DISTINCT EventCode)) AS codes
FROM event_records WHERE {_QUALIFIES} AND {_DATE_OF_KEY} IS NULL
GROUP BY SQLDATE"""

MERGE_EVENT_UPDATES_SQL = "WITH " + MERGED_EVENTS_CTE + "\nSELECT * FROM merged"

STREAM_INGEST_UPDATES_SQL = MERGE_EVENT_UPDATES_SQL
STREAM_CLEAN_EVENTS_SQL = _MERGED_BASE + "\nSELECT * FROM clean"
STREAM_WEEKLY_PROVINCE_INDEX_SQL = _MERGED_BASE + f",\n{_WEEKLY}\nSELECT * FROM weekly"
STREAM_MAP_COMPARISON_SQL = _MERGED_BASE + f",\n{_ANCHOR}\n" + _comparison("pcode")

# District totals beside those of the events located to a city.
_SUMMARY_OF = "(WITH {ctes},\n" + _SUMMARY + "\nSELECT * FROM summary)"
DISTRICT_PRECISION_REPORT_SQL = f"""WITH city AS (SELECT * FROM event_records WHERE ActionGeo_Type = 4),
every_event AS {_SUMMARY_OF.replace("{ctes}", _clean_ctes("event_records"))},
precise AS {_SUMMARY_OF.replace("{ctes}", _clean_ctes("city"))}
SELECT e.pcode, e.district_name, e.province_name, e.event_count, e.total_intensity,
       coalesce(p.event_count, 0) AS precise_events, coalesce(p.total_intensity, 0.0) AS precise_intensity
FROM every_event e LEFT JOIN precise p ON p.pcode = e.pcode"""

# One value per observed week for every district code and family.
WEEKLY_DISTRICT_FAMILY_SERIES_SQL = _DASH + """,
sums AS (SELECT event_family, pcode, week, coalesce(sum(intensity), 0.0) AS total FROM enriched GROUP BY ALL),
series AS (SELECT DISTINCT event_family, pcode FROM sums)
SELECT p.event_family, p.pcode, list(round_even(coalesce(s.total, 0.0), 2) ORDER BY a.position) AS data
FROM series p CROSS JOIN axis a
LEFT JOIN sums s ON s.event_family = p.event_family AND s.pcode = p.pcode AND s.week = a.week
GROUP BY p.event_family, p.pcode"""

# Weeks with their first publication, late events, and national totals then and now.
_NATIONAL_OF = "(WITH {ctes},\n" + f"{_WEEKLY},\n{_NATIONAL}" + "\nSELECT * FROM national)"
LATE_ARRIVAL_WEEKLY_SQL = "WITH " + MERGED_EVENTS_CTE + f""",
published AS (SELECT week, min(published_at) AS first_published FROM index_runs WHERE published_at IS NOT NULL GROUP BY week),
every_row AS (SELECT *, 0 AS src FROM event_records UNION ALL SELECT *, 1 AS src FROM event_updates),
known AS (
  SELECT * EXCLUDE (src, rn, week) FROM (
    SELECT r.*, p.week, row_number() OVER (PARTITION BY p.week, GLOBALEVENTID ORDER BY DATEADDED DESC, src DESC) AS rn
    FROM published p JOIN every_row r ON r.DATEADDED <= p.first_published)
  WHERE rn = 1 AND CAST(date_trunc('week', {_DATE_OF_KEY}) AS DATE) = week),
before AS {_NATIONAL_OF.replace("{ctes}", _clean_ctes("known"))},
after AS {_NATIONAL_OF.replace("{ctes}", _clean_ctes("merged"))},
seen AS (SELECT GLOBALEVENTID, min(DATEADDED) AS first_added FROM every_row GROUP BY GLOBALEVENTID),
late AS (
  SELECT p.week, count(*) AS n
  FROM (SELECT *, CAST(date_trunc('week', {_DATE_OF_KEY}) AS DATE) AS week FROM merged WHERE {_QUALIFIES}) m
  JOIN published p ON p.week = m.week JOIN seen s ON s.GLOBALEVENTID = m.GLOBALEVENTID
  WHERE s.first_added > p.first_published GROUP BY p.week)
SELECT p.week, p.first_published, coalesce(l.n, 0) AS late_events,
       coalesce(b.events, 0) AS published_events, coalesce(b.intensity, 0.0) AS published_intensity,
       coalesce(a.events, 0) AS current_events, coalesce(a.intensity, 0.0) AS current_intensity
FROM published p LEFT JOIN before b ON b.week = p.week LEFT JOIN after a ON a.week = p.week LEFT JOIN late l ON l.week = p.week
WHERE b.week IS NOT NULL OR a.week IS NOT NULL"""

# Job name -> reference SQL, for every job whose result the SQL states exactly.
SQL_BY_JOB = {
    "extract_events": EXTRACT_EVENTS_SQL,
    "extract_funnel": EXTRACT_FUNNEL_SQL,
    "date_span": DATE_SPAN_SQL,
    "distinct_codes": DISTINCT_CODES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "match_rate": MATCH_RATE_SQL,
    "duplicate_report": DUPLICATE_REPORT_SQL,
    "district_point_lookup": DISTRICT_POINT_LOOKUP_SQL,
    "unmatched_locations": UNMATCHED_LOCATIONS_SQL,
    "overlap_matches": OVERLAP_MATCHES_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
    "weekly_province_index": WEEKLY_PROVINCE_INDEX_SQL,
    "district_summary": DISTRICT_SUMMARY_SQL,
    "publish_summary_csv": DISTRICT_SUMMARY_SQL,
    "weekly_district_index": WEEKLY_DISTRICT_INDEX_SQL,
    "province_summary": PROVINCE_SUMMARY_SQL,
    "weekly_province_family_index": WEEKLY_PROVINCE_FAMILY_INDEX_SQL,
    "district_family_summary": DISTRICT_FAMILY_SUMMARY_SQL,
    "map_comparison": MAP_COMPARISON_SQL,
    "province_period_comparison": PROVINCE_PERIOD_COMPARISON_SQL,
    "district_weekly": DISTRICT_WEEKLY_SQL,
    "family_weekly": FAMILY_WEEKLY_SQL,
    "family_district_weekly": FAMILY_DISTRICT_WEEKLY_SQL,
    "week_axis": WEEK_AXIS_SQL,
    "national_weekly": NATIONAL_WEEKLY_SQL,
    "national_trend": NATIONAL_TREND_SQL,
    "national_by_family": NATIONAL_BY_FAMILY_SQL,
    "national_trend_chart": NATIONAL_TREND_CHART_SQL,
    "grand_mean": GRAND_MEAN_SQL,
    "peak_week": PEAK_WEEK_SQL,
    "province_week_matrix": PROVINCE_WEEK_MATRIX_SQL,
    "province_rolling_intensity": PROVINCE_ROLLING_INTENSITY_SQL,
    "district_rolling_intensity": DISTRICT_ROLLING_INTENSITY_SQL,
    "top_provinces": TOP_PROVINCES_SQL,
    "province_series": PROVINCE_SERIES_SQL,
    "district_series_count": DISTRICT_SERIES_COUNT_SQL,
    "district_series_intensity": DISTRICT_SERIES_INTENSITY_SQL,
    "family_district_series_count": FAMILY_DISTRICT_SERIES_COUNT_SQL,
    "family_district_series_intensity": FAMILY_DISTRICT_SERIES_INTENSITY_SQL,
    "top25_districts_by_count": TOP25_DISTRICTS_BY_COUNT_SQL,
    "top25_districts_by_intensity": TOP25_DISTRICTS_BY_INTENSITY_SQL,
    "district_table": DISTRICT_TABLE_SQL,
    "map_lookup": MAP_LOOKUP_SQL,
    "map_lookup_by_family": MAP_LOOKUP_BY_FAMILY_SQL,
    "dashboard_meta": DASHBOARD_META_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "summary_statistics": SUMMARY_STATISTICS_SQL,
    "validate_boundaries": VALIDATE_BOUNDARIES_SQL,
    "merge_event_updates": MERGE_EVENT_UPDATES_SQL,
    "district_precision_report": DISTRICT_PRECISION_REPORT_SQL,
    "weekly_district_family_series": WEEKLY_DISTRICT_FAMILY_SERIES_SQL,
    "late_arrival_weekly": LATE_ARRIVAL_WEEKLY_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "stream_ingest_updates": STREAM_INGEST_UPDATES_SQL,
    "stream_clean_events": STREAM_CLEAN_EVENTS_SQL,
    "stream_weekly_province_index": STREAM_WEEKLY_PROVINCE_INDEX_SQL,
    "stream_map_comparison": STREAM_MAP_COMPARISON_SQL,
}
