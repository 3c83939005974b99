"""Odd files must never stop the others: archives and bulletins made up for the test."""

from __future__ import annotations

import io
import zipfile
from epispark.plans import ingest
from epispark.sources.archives import extract_members, list_members


def archive(members, spoil: bool = False) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members:
            z.writestr(name, content)
    data = bytearray(out.getvalue())
    if spoil:  # breaks the compressed bytes of the first member
        start = 30 + len(members[0][0])
        data[start:start + 6] = b"\xff" * 6
    return data


def test_odd_archives(spark):
    rows = [("empty", archive([])), ("plain", archive([("readme.txt", b"x")])), ("folder", archive([("d/", b""), ("d/a.csv", b"1")])),
            ("twice", archive([("a.csv", b"first"), ("a.csv", b"second")])), ("spoilt", archive([("a.csv", b"abc" * 99), ("b.csv", b"ok")], True)),
            ("cut", bytearray(b"PK\x03\x04"))]
    archives = spark.createDataFrame(rows, "path string, content binary")
    listed = {(r.path, r.member, r.ok) for r in list_members(archives).collect()}
    assert ("folder", "d/", True) in listed and ("cut", None, False) in listed and not any(p == "empty" for p, _, _ in listed)
    found = [(r.path, r.member, r.content and bytes(r.content), r.error) for r in extract_members(archives).collect()]
    assert ("twice", "a.csv", b"first", None) in found and ("twice", "a.csv", b"second", None) in found
    assert ("spoilt", "a.csv", None, "member") in found and ("spoilt", "b.csv", b"ok", None) in found


def test_only_href_attributes_are_links(spark, tmp_path):
    html = '<a data-href="z.csv" href="y.csv">y</a><a\nclass="b" href=\'./x.csv\'>x</a>'
    spark.createDataFrame([("http://h.example/p/i.html", html)], "url string, html string").write.parquet(f"{tmp_path}/index_pages.parquet")
    links = [str(r) for r in ingest.link_extract(spark, str(tmp_path)).collect()]
    assert len(links) == 2 and not any("z.csv" in link for link in links)
