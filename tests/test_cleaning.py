"""Extract predicates, quarantine, point filters and best-record dedup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geopulse.operators import cleaning
from geopulse.schemas import EVENT_RECORD_SCHEMA, RAW_EXTRACT_SCHEMA

D = dt.date(2025, 6, 2)


def _raw(spark, rows):
    full = [(20250602, "141", name, lat, lon, g, m, s, D) for (name, lat, lon, g, m, s) in rows]
    return spark.createDataFrame(full, RAW_EXTRACT_SCHEMA)


def test_dedup_keeps_most_sources_then_mentions(spark):
    # One key with (sources, mentions) of (2, 50), (5, 1), (5, 3), (null, 99): (5, 3) wins.
    rows = [("a", -6.0, 106.0, -5.0, 50, 2), ("b", -6.0, 106.0, -5.0, 1, 5), ("c", -6.0, 106.0, -5.0, 3, 5),
            ("d", -6.0, 106.0, -5.0, 99, None)]
    kept = cleaning.dedup_keep_best(_raw(spark, rows)).collect()
    assert len(kept) == 1 and (kept[0]["NumSources"], kept[0]["NumMentions"], kept[0]["ActionGeo_FullName"]) == (5, 3, "c")


def test_dedup_breaks_remaining_ties_by_score_then_name(spark):
    rows = [("z", 1.0, 100.0, -2.0, 3, 1), ("y", 1.0, 100.0, -2.0, 3, 1), ("x", 1.0, 100.0, None, 3, 1),
            ("w", 1.0, 100.0, -9.0, 3, 1)]
    kept = cleaning.dedup_keep_best(_raw(spark, rows)).first()
    assert (kept["GoldsteinScale"], kept["ActionGeo_FullName"]) == (-9.0, "w")


def test_dedup_is_idempotent_and_order_free(spark):
    rows = [(f"n{i % 3}", float(i % 2), 100.0 + i % 4, -1.0 * (i % 5), i % 7, i % 3) for i in range(60)]
    df = _raw(spark, rows)
    once = cleaning.dedup_keep_best(df)
    twice = cleaning.dedup_keep_best(once)
    shuffled = cleaning.dedup_keep_best(df.repartition(7).orderBy(F.rand(3)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_duplicate_groups_report_dropped_mentions(spark):
    rows = [("a", 0.5, 100.0, -1.0, 10, 3), ("a", 0.5, 100.0, -1.0, 10, 3), ("b", 0.5, 100.0, -1.0, 4, 1),
            ("solo", 0.7, 100.0, -1.0, 2, 1)]
    rep = cleaning.duplicate_groups(cleaning.dedup_groups(_raw(spark, rows))).collect()
    assert len(rep) == 1
    r = rep[0]
    assert (r["rows"], r["kept_sources"], r["kept_mentions"], r["dropped_mentions"]) == (3, 3, 10, 14)


def test_extract_quarantines_invalid_dates_and_nan(spark):
    base = dict(GLOBALEVENTID=1, ActionGeo_Type=4, ActionGeo_FullName="p", NumArticles=1, AvgTone=0.0,
                DATEADDED=20250101000000, SOURCEURL="u", NumMentions=2, NumSources=1)
    rows = [
        dict(base, SQLDATE=20250229, EventCode="141", ActionGeo_CountryCode="ID", ActionGeo_Lat=1.0,
             ActionGeo_Long=100.0, GoldsteinScale=-5.0),
        dict(base, SQLDATE=20250301, EventCode="190", ActionGeo_CountryCode="ID", ActionGeo_Lat=float("nan"),
             ActionGeo_Long=100.0, GoldsteinScale=float("nan")),
        dict(base, SQLDATE=20250301, EventCode="014", ActionGeo_CountryCode="ID", ActionGeo_Lat=1.0,
             ActionGeo_Long=100.0, GoldsteinScale=-5.0),
        dict(base, SQLDATE=20250301, EventCode="180", ActionGeo_CountryCode="ID ", ActionGeo_Lat=1.0,
             ActionGeo_Long=100.0, GoldsteinScale=-5.0),
        dict(base, SQLDATE=20240630, EventCode="180", ActionGeo_CountryCode="ID", ActionGeo_Lat=1.0,
             ActionGeo_Long=100.0, GoldsteinScale=-5.0),
    ]
    src = spark.createDataFrame([tuple(r[c] for c in EVENT_RECORD_SCHEMA.fieldNames()) for r in rows], EVENT_RECORD_SCHEMA)
    sel = cleaning.select_extract(src)
    valid, quarantined = cleaning.split_valid_dates(sel)
    assert quarantined.count() == 1
    got = valid.collect()
    assert len(got) == 1 and got[0]["ActionGeo_Lat"] is None and got[0]["GoldsteinScale"] is None
    assert got[0]["date"] == dt.date(2025, 3, 1)


def test_cutoff_is_24_months_before_as_of():
    assert cleaning.ExtractParams().cutoff_key() == 20240701
    assert cleaning.ExtractParams(months=None, days=7).cutoff_key() == 20260624
