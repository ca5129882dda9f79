import gzip
import hashlib

from wardflow.llm import warc

# Made-up pages: copies below and above the length from which they are stored once.
PAGES = [
    (1, "http://a/1", "x" * 1000), (5, "http://a/5", "x" * 1000), (3, None, "x" * 1000), (4, "http://a/é\n", "é" * 499), (6, "http://b", "é" * 499),
    (7, "u", None), (8, "u", ""), (9, "u", "a\r\n\r\nb" * 40_000), (None, "u", "x" * 1000), (9, "u", "again"),
]


def expected():
    out = []
    for page, url, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if p is not None and h == html]
        refers_to = max(same) if len(payload) >= 1000 and page is not None and page != max(same) else None
        out.append((page, url, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to,
                    b"" if refers_to else payload))
    return sorted(out, key=str)


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write_archives(spark, pages, str(tmp_path / "w"))
    rows = warc.read_records(index).collect()
    have = [(r["page_id"], r["url"], r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"], bytes(r["payload"])) for r in rows]
    assert sorted(have, key=str) == expected()
    some = warc.read_records(index.where("page_id IN (4, 8)")).collect()
    assert sorted(r["page_id"] for r in some) == [4, 8]
    place = index.where("page_id = 8").first()
    whole = gzip.open(place["path"].replace("file:", "")).read()
    assert whole.count(b"WARC/1.1\r\n") == index.where(index.path == place["path"]).count()


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(spark, pages, str(tmp_path / "w"))).count() == 0


def test_all_pages_come_back(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").toPandas().set_index("page_id")
    got = warc.archived_pages(spark, sf0001).toPandas().set_index("page_id")
    assert len(got) == len(pages)
    assert all(got.payload_digest[i] == hashlib.sha1(h.encode()).hexdigest() for i, h in pages.html.items())
