"""Entity resolution against exact references: brute-force edit distance and recursive reachability."""

import itertools
import random

import pytest

from tests.compare import assert_same, duck_rows
from wardflow.jobs import matching
from wardflow.llm import graph
from wardflow.operators import matching as matching_operators
from wardflow.operators.matching import clusters, deletion_variants, near_duplicates
from wardflow.jobs.reference_sql import WITH_ANALYTICS
from pyspark.sql import functions as F


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force_pairs(rows, limit=2):
    by_block = {}
    for pid, block, name in rows:
        by_block.setdefault(block, []).append((pid, name))
    out = {}
    for members in by_block.values():
        for (p, n), (q, m) in itertools.combinations(members, 2):
            if p == q:
                continue
            d = edit_distance(n, m)
            if d <= limit:
                a, b = sorted((p, q))
                out[(a, b)] = min(d, out.get((a, b), d))
    return out


def test_deletion_variants(spark):
    got = spark.range(1).select(deletion_variants(F.lit("abc"), 2).alias("v")).first().v
    assert sorted(got) == sorted(["abc", "bc", "ac", "ab", "a", "b", "c"])


def test_near_duplicates_small(spark):
    # Invented names for the test; non-ASCII letters count as one character each.
    rows = [("P1", "d1", "jösé ruiz"), ("P2", "d1", "jose ruiz"), ("P3", "d1", "josé ruiz"),
            ("P4", "d1", "ana lee"), ("P5", "d2", "jose ruiz"), ("P6", "d1", "jose ruizzz"),
            ("P7", "d1", "ana lee"), ("P7", "d1", "ana lee"), ("P8", "d1", None)]
    df = spark.createDataFrame(rows, "patient_id string, dob string, name string")
    got = {(r.patient_id_a, r.patient_id_b): r.distance for r in near_duplicates(df, "patient_id", "dob", "name").collect()}
    expected = brute_force_pairs([r for r in rows if r[2] is not None])
    assert got == expected


def test_near_duplicates_of_every_length(spark):
    # Made-up names of few letters, so that edits at all places and lengths occur.
    rng = random.Random(3)
    rows = [(f"P{i}", f"d{i % 3}", "".join(rng.choice("ab é") for _ in range(rng.randrange(13)))) for i in range(600)]
    found = near_duplicates(spark.createDataFrame(rows, "patient_id string, dob string, name string"), "patient_id", "dob", "name")
    got = {(r.patient_id_a, r.patient_id_b): r.distance for r in found.collect()}
    assert got == brute_force_pairs(rows)


def test_near_duplicates_do_not_broadcast_what_names_expand_to(spark):
    people = spark.createDataFrame([("P1", "d1", "ana lee")], "patient_id string, dob string, name string")
    plan = near_duplicates(people, "patient_id", "dob", "name")._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_mark" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_near_duplicate_patients_match_brute_force(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    _, rows = duck_rows(WITH_ANALYTICS + """
        SELECT patient_id, date_of_birth, lower(first_name || ' ' || last_name) FROM (
          SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY landed_at DESC NULLS LAST,
                 src_file DESC NULLS LAST, src_line DESC NULLS LAST) AS rn FROM h_patients
          WHERE patient_id IS NOT NULL) WHERE rn = 1 AND date_of_birth IS NOT NULL
          AND first_name IS NOT NULL AND last_name IS NOT NULL""", sf001)
    expected = brute_force_pairs(rows)
    got = {(r.patient_id_a, r.patient_id_b): r.distance
           for r in matching.near_duplicate_patients(spark, sf001).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    # Invented contact keys for the test: P1-P2 share an e-mail, P2-P3 a phone, P4 stands alone.
    edges = spark.createDataFrame([("P1", "e:x"), ("P2", "e:x"), ("P2", "p:1"), ("P3", "p:1"), ("P5", "p:9"),
                                   ("P6", "p:9"), ("P6", "e:y"), ("P7", "e:y")], "patient_id string, key string")
    nodes = spark.createDataFrame([("P1",), ("P2",), ("P3",), ("P4",), ("P5",), ("P6",), ("P7",), (None,)],
                                  "patient_id string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in clusters(edges, nodes, "patient_id", "key").collect()}
    assert got == {"P1": ("P1", 3), "P2": ("P1", 3), "P3": ("P1", 3), "P4": ("P4", 1),
                   "P5": ("P5", 3), "P6": ("P5", 3), "P7": ("P5", 3)}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    # Made-up ids in one chain of shared keys, and ids that share none.
    size, jobs = 60, []
    edges = spark.range(size).selectExpr("format_string('P%03d', id) patient_id", "explode(array(id, id + 1)) key").union(
        spark.range(50).selectExpr("format_string('Q%03d', id)", "id + 1000"))
    written = matching_operators.saved
    monkeypatch.setattr(graph, "saved", lambda *given: jobs.append(given[-1]) or written(*given))
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in clusters(edges, edges, "patient_id", "key").collect()}
    assert got == {f"P{i:03}": ("P000", size) for i in range(size)} | {f"Q{i:03}": (f"Q{i:03}", 1) for i in range(50)}
    assert len(jobs) < 40


def test_identity_clusters_match_reference(spark, sf001):
    assert_same(matching.patient_identity_clusters(spark, sf001), matching.PATIENT_IDENTITY_CLUSTERS_SQL, sf001)
