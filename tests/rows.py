"""Small hand-built inputs. Every value here is made up for the tests."""

from __future__ import annotations

from martlake import schemas

BASE_TS = 1772409600  # 2026-03-02 00:00:00 UTC


def change(seq, table, type_, ts, data, old=None, database="shop"):
    return (database, table, type_, ts, data, old, seq)


def changes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DB_CHANGE)


def log(seq, ts, mid="m1", uid=None, sid="s1", ch="web", is_new="0", page=None, start=None,
        err=None, displays=None, actions=None, common=True):
    c = {"mid": mid, "uid": uid, "sid": sid, "vc": "v1", "ch": ch, "ar": "1", "is_new": is_new} if common else None
    return (c, page, start, err, displays, actions, ts, seq)


def page(page_id="home", last=None, item=None, item_type=None, during=1000):
    return {"page_id": page_id, "last_page_id": last, "item": item, "item_type": item_type,
            "during_time": during}


def log_df(spark, rows):
    return spark.createDataFrame(rows, schemas.APP_LOG)


def store_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DIM_STORE)
