"""URL verdicts and archives of pages made up for the test."""

from __future__ import annotations

import gzip
import hashlib

from belay.llm.url_filter import judge_urls
from belay.llm.warc import read_records, reading_tasks, write_archives

PAGES = "page_id bigint, url string, html string, digest string, archive string, host string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "d", "a", "h") for i, u, h in rows], PAGES)


def test_stated_rules_fit_hosts_subdomains_and_paths(spark):
    urls = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "http://x.net?a/": ("x.net", "", None, None),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://ÄB.net/": ("Äb.net", "/", "net/", "block"),
        "x://http://b.net/": ("http:", "//b.net/", None, None),
    }
    rows = [(i, u, None) for i, u in enumerate(urls)]
    got = {r.page_id: r for r in judge_urls(pages(spark, rows)).collect()}
    assert len(got) == len(urls)
    for (i, url, _), (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        r = got[i]
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_mined_rules_carry_over_to_other_urls(spark):
    rows = [(i, f"http://shop{i}.net/casino/{i}", None) for i in range(40)]
    rows += [(100 + i, f"http://b{i}.org/fr/news/{i}", None) for i in range(40)]
    rows += [(200, "http://q.example.com/casino/7", None), (201, "http://q.example.com/news/7", None)]
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, rows)).collect()}
    assert (got[200], got[201]) == ("block", "allow")


def test_tokens_that_always_occur_together_do_not_multiply_rules(spark):
    together = "&".join(f"p{i}=1" for i in range(24))
    rows = [(i, f"http://shop{i}.net/casino?{together}", None) for i in range(40)]
    rows += [(100 + i, f"http://b{i}.org/fr/news?{together[:3]}", None) for i in range(40)]
    rows += [(200, "http://q.example.com/x?p7=2", None), (201, "http://q.example.com/x?p0=2", None), (202, "http://q.example.com/news", None)]
    got = {r.page_id: r.verdict for r in judge_urls(pages(spark, rows)).collect()}
    assert (got[200], got[201], got[202]) == ("block", "allow", "allow")


def test_no_pages(spark, tmp_path):
    none = pages(spark, [])
    assert judge_urls(none).collect() == []
    assert read_records(write_archives(none, str(tmp_path / "w")), str(tmp_path / "w")).collect() == []


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(5, "http://a/ b\r\nX: y", long), (2, "http://b/", long), (9, None, long), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", "x" * 100), (1, "u", "x" * 99), (10, "u", "x" * 99), (11, "big", "y" * 3_000_000),
            (12, "last", "\n")]
    path = str(tmp_path / "warc")
    index = write_archives(pages(spark, rows), path)
    got = {r.page_id: r for r in read_records(index, path).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and i != 2
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_selected_records_only(spark, tmp_path):
    path = str(tmp_path / "warc")
    index = write_archives(pages(spark, [(i, f"http://x/{i}", f"page {i}") for i in range(50)]), path)
    got = read_records(index.where("url = 'http://x/7'"), path).collect()
    assert [(r.page_id, bytes(r.payload)) for r in got] == [(7, b"page 7")]


def test_archives_unpack_as_a_whole(spark, tmp_path):
    path = tmp_path / "warc"
    write_archives(pages(spark, [(i, f"http://x/{i}", f"page {i}") for i in range(50)]), str(path))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (path / "archives").glob("*.warc.gz"))
    assert data.count(b"WARC/1.1\r\n") == 50


def test_archives_are_read_back_by_all_cores_in_bounded_pieces():
    assert [reading_tasks(size, 8) for size in (0, 1, 2 << 20, 8 << 20, 64 << 20)] == [1, 1, 1, 4, 8]
    assert reading_tasks(1 << 40, 1000) == (1 << 40) // (128 << 20)
