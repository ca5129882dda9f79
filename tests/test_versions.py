"""Current state, upserts and resent copies."""

import datetime as dt

from wardflow.operators.versions import current_state, drop_resent_copies, merge_current_state, repeats_of_earlier

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "patient_id string, email string, landed_at timestamp, src_file string, src_line bigint"


def test_newest_arrival_wins_and_nulls_lose(spark):
    # Invented patient rows for the test.
    rows = [("P1", "old@x", T0, "a", 2), ("P1", "new@x", T0 + dt.timedelta(days=1), "b", 2),
            ("P1", "tie-lower@x", T0 + dt.timedelta(days=1), "a", 9), ("P2", "keyed@x", T0, None, None),
            ("P2", "file@x", T0, "c", 2), (None, "none@x", T0, "d", 2)]
    got = {r.patient_id: (r.email, r.versions) for r in
           current_state(spark.createDataFrame(rows, SCHEMA), "patient_id", ["email"]).collect()}
    assert got == {"P1": ("new@x", 3), "P2": ("file@x", 2)}


def test_merge_updates_inserts_and_is_stable_on_empty_feed(spark):
    state = current_state(spark.createDataFrame([("P1", "a@x", T0, "f", 2), ("P2", "b@x", T0, "f", 3)], SCHEMA),
                          "patient_id", ["email"])
    updates = spark.createDataFrame([("P1", "a2@x", T0 + dt.timedelta(days=2), "g", 2),
                                     ("P3", "c@x", T0 + dt.timedelta(days=2), "g", 3)], SCHEMA)
    merged = merge_current_state(state, updates, "patient_id", ["email"])
    got = {r.patient_id: (r.email, r.versions) for r in merged.collect()}
    assert got == {"P1": ("a2@x", 2), "P2": ("b@x", 1), "P3": ("c@x", 1)}
    empty = spark.createDataFrame([], SCHEMA)
    again = {r.patient_id: (r.email, r.versions) for r in
             merge_current_state(merged, empty, "patient_id", ["email"]).collect()}
    assert again == got
    repeated = {r.patient_id: (r.email, r.versions) for r in
                merge_current_state(merged, updates, "patient_id", ["email"]).collect()}
    assert repeated == got


def test_resent_copies_keep_first_arrival(spark):
    rows = [("A1", "x", T0 + dt.timedelta(days=3), "resend", 2), ("A1", "x", T0, "orig", 5),
            ("A1", "y", T0 + dt.timedelta(days=4), "fix", 2), (None, None, T0, "n", 2), (None, None, T0, "m", 3)]
    df = spark.createDataFrame(rows, "appointment_id string, status string, landed_at timestamp, "
                                     "src_file string, src_line bigint")
    got = sorted((tuple(r) for r in drop_resent_copies(df, ["appointment_id", "status"]).collect()), key=str)
    assert got == sorted([("A1", "x", T0, "orig", 5), ("A1", "y", T0 + dt.timedelta(days=4), "fix", 2),
                          (None, None, T0, "m", 3)], key=str)


def test_repeats_tell_nulls_apart_and_shuffle_once(spark):
    # Invented rows for the test: the same values, but in other columns, are not the same content.
    later = T0 + dt.timedelta(days=1)
    rows = [("A1", "x", None, T0), ("A1", None, "x", later), ("A1", "x", None, later), (None, "y", None, T0), (None, "y", None, later),
            (None, None, "y", later), ("A2", "x", None, later)]
    told = repeats_of_earlier(spark.createDataFrame(rows, "id string, a string, b string, landed_at timestamp"), ["id", "a", "b"], "id")
    got = {(r.id, r.a, r.b, r.landed_at): (r.repeated, r.known) for r in told.collect()}
    assert got == {rows[0]: (False, False), rows[1]: (False, True), rows[2]: (True, True), rows[3]: (False, False),
                   rows[4]: (True, False), rows[5]: (False, False), rows[6]: (False, False)}
    plan = told.select("repeated", "known")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
