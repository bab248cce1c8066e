import base64
import glob
import hashlib

from lifelens.llm.warc import read_archives, shard_borders, write_archives

PAGES = [
    (5, "http://a/5", "same"), (3, "http://a/3", "same"), (9, "http://a/9", "same"), (1, None, None), (2, "x\r\ny z", ""),
    (7, "http://a/7", "é\r\n\r\nWARC/1.1\r\n"), (8, "http://a/8", "x" * 200_000), (8, "http://a/8", "x" * 200_000),
    (-4, "http://a/n", "below zero"), (None, "http://a/none", "no id"),
]


def expected():
    first = {}
    for page, _, html in PAGES:
        if page is not None:
            first[html or ""] = min(first.get(html or "", page), page)
    out, seen = [], set()
    for page, _, html in PAGES:
        payload = (html or "").encode()
        origin = first.get(html or "")
        revisit = origin is not None and (origin != page or (page, html) in seen)
        seen.add((page, html))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page, len(payload), digest, "revisit" if revisit else "response", origin if revisit else None, None if revisit else payload))
    return sorted(out, key=str)


def test_records_come_back_as_written(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "k") for p in PAGES], "page_id long, url string, html string, sha string").repartition(3)
    contents = []
    for name in ("a", "b"):
        folder = f"{tmp_path}/{name}"
        write_archives(pages, folder, file_bytes=300)
        rows = read_archives(spark, f"file://{folder}").collect()
        fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
        got = sorted((tuple(bytes(r[f]) if f == "payload" and r[f] is not None else r[f] for f in fields) for r in rows), key=str)
        assert got == expected()
        files = sorted(glob.glob(f"{folder}/archives/*.warc.gz"))
        assert len(files) > 1
        contents.append(b"".join(open(f, "rb").read() for f in files))
    assert contents[0] == contents[1]


def test_files_outside_the_manifest_do_not_count(spark, tmp_path):
    folder = f"file://{tmp_path}/c"
    pages = spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string")
    write_archives(pages, folder)
    (tmp_path / "c/archives/stray.warc.gz").write_bytes(b"unfinished")
    assert read_archives(spark, folder).count() == 1
    write_archives(pages.limit(0), f"{tmp_path}/d")
    assert read_archives(spark, f"{tmp_path}/d").count() == 0


def test_the_same_pages_give_the_same_files_whatever_the_partitions(spark, tmp_path):
    # Enough made-up pages for Spark to estimate ranges from samples, in two orders and numbers of partitions.
    pages = spark.range(60_000).selectExpr("id * id AS page_id", "concat('http://a/', id) AS url", "repeat(md5(string(id % 50000)), 4) AS html")
    manifests = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (3, 11):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            folder = f"{tmp_path}/{partitions}"
            write_archives(pages.repartition(partitions), folder, file_bytes=100_000, shard_bytes=1_000_000)
            manifests.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert manifests[0] == manifests[1] and sum(m[1] for m in manifests[0]) == 60_000
    assert shard_borders(pages, 1_000_000).size in range(6, 9)


def test_pages_without_ids_or_payload(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, None), (None, "u", "")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/e")
    assert read_archives(spark, f"{tmp_path}/e").count() == 2
