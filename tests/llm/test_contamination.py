import hashlib
import re

from wardflow.llm import contamination


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at:at + len(part)] == part:
                    found.add(str(name))
                    hit.update(range(at, at + len(part)))
    return len(own), len(hit), sorted(found)


# Made-up texts; the second half holds windows of the items with other marks and case.
LONG = " ".join(f"w{i % 17}é" for i in range(30))
ITEMS = [(1, LONG), (2, "Short, item"), (10, "short item"), (3, None), (4, "!!"), (None, "nobody"), (2, "Short, item")]
DOCS = [
    (1, f"before {LONG.upper()} after"), (2, "A short -- ITEM here; short\nitem"), (3, None), (4, ""), (5, "shortitem short. items"),
    (6, " ".join(LONG.split()[3:16]) + " end"), (7, " ".join(LONG.split()[3:15])), (8, "x " * 50_000 + "short item"), (None, "short item"),
    (2, "short item"),
]


def tables(spark):
    docs = spark.createDataFrame([(*d, 5, "x") for d in DOCS], "doc_id long, text string, words int, items string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def found(frame):
    counted = frame.select("key", "n_words", contamination.covered_words().alias("n_hit"), "items", "spans")
    return sorted(((r["key"] is not None, r["key"] or 0, r["n_words"], r["n_hit"], r["items"]) for r in counted.collect()), key=str)


def test_occurrences_match_a_word_by_word_search(spark):
    docs, items = tables(spark)
    expected = sorted(((d is not None, d or 0, *by_hand(t, [i for i in ITEMS if i[0] is not None])) for d, t in DOCS), key=str)
    assert found(contamination.find_benchmark_text(docs, items)) == expected


def test_a_benchmark_in_several_automata_finds_the_same(spark, monkeypatch):
    docs, items = tables(spark)
    docs = docs.unionByName(docs.where("doc_id IS NULL"))
    one = found(contamination.find_benchmark_text(docs, items))
    spans = lambda: sorted(map(str, contamination.find_benchmark_text(docs, items).collect()))
    before = spans()
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 60)
    assert found(contamination.find_benchmark_text(docs, items)) == one
    assert spans() == before and len(one) == len(DOCS) + 1


def test_spans_point_into_the_original_text():
    automaton = contamination.automaton_of(contamination.item_windows([("1", "short item")], 13))
    text = "é, A short -- ITEM! here"
    spans = contamination.byte_spans(text, contamination.search(text, automaton)[2])
    assert [text.encode()[a:b].decode() for a, b in spans] == ["short -- ITEM"]


def test_report(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    got = contamination.benchmark_contamination(spark, sf0001).collect()
    assert len(got) == len(docs)
    for r in [r for r in got if r["n_hit"]] + got[:10]:
        n, hit, names = by_hand(docs[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n, hit, len(names))
        assert r["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert contamination.find_benchmark_text(docs.limit(0), items).count() == 0
    assert contamination.find_benchmark_text(docs, items.limit(0)).where("size(items) > 0").count() == 0
