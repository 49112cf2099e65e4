import base64
import gzip
import hashlib

from pyarrow.fs import FileSelector
from tidewright.llm.archive import CaptureIndex, IndexReader, archive_folder, build_index, find_captures, open_folder, read_captures, url_key, write_archive

HTML = ["<p>one</p>", None, "", "<p>one</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb é🙂", "x" * 200_000, "", "<p>one</p>"]
URLS = ["http://www.example.org:80/a?b=c#d", "https://example.org", None, "not a url\t\n", "http://[bad", "http://www.example.org/a?b=c", "", "http://www.example.org/a?b=c"]
PAGES = [(i * 3 % 8 + 10, u, h, "x") for i, (u, h) in enumerate(zip(URLS, HTML))]
SCHEMA = "page_id long, url string, html string, digest string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def brute(min_bytes):
    out = {}
    for i, _, html, _ in PAGES:
        body = (html or "").encode()
        first = min(j for j, _, h, _ in PAGES if (h or "") == (html or ""))
        refers = None if first == i or len(body) < min_bytes else str(first)
        out[str(i)] = ("response" if refers is None else "revisit", len(body), digest(html), refers, None if refers else body)
    return out


def run(spark, min_bytes=0):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    folder = archive_folder(spark)
    index = build_index(write_archive(pages, folder, min_bytes=min_bytes), folder, block_lines=2)
    return folder, index, pages


def test_round_trip(spark):
    for min_bytes in (0, 5):
        folder, index, pages = run(spark, min_bytes)
        rows = read_captures(folder, find_captures(index, pages)).collect()
        got = {r.capture_id: (r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in rows}
        assert len(rows) == len(PAGES) and got == brute(min_bytes)


def test_files_are_plain_gzip_archives(spark):
    folder, index, _ = run(spark)
    fs, base = open_folder(folder)
    files = [f.path for f in fs.get_file_info(FileSelector(base)) if f.path.endswith(".warc.gz")]
    text = b"".join(gzip.decompress(fs.open_input_stream(f, compression=None).read()) for f in files)
    assert text.count(b"WARC-Record-ID: ") == len(PAGES)
    reader = IndexReader(index)
    assert reader.find("zz") is None and reader.find("") is None
    assert IndexReader(CaptureIndex(folder, ())).find("a") is None


def test_keys_sort_by_host():
    assert url_key("HTTP://user@News.Example.org:8080/x?y#z") == "org,example,news)/x?y"
    assert url_key("https://example.org") == "org,example)/"


def test_empty_table(spark):
    pages = spark.createDataFrame([], SCHEMA)
    folder = archive_folder(spark)
    index = build_index(write_archive(pages, folder), folder)
    assert read_captures(folder, find_captures(index, pages)).count() == 0
