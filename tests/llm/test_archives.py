"""Web archives written and read back, and ZIP directories of both forms. Made-up pages."""

from __future__ import annotations

import hashlib
import zipfile

import pytest
from pyarrow.fs import LocalFileSystem

from marquee.llm.archives import member_start, read_packages, write_packages, zip_members


def test_pages_read_back_exactly(spark, tmp_path):
    long, other = "é\r\n\r\nPK\x05\x06" * 200, "x" * 300_000
    pages = [(1, "http://a.example/ b", long), (2, None, long), (3, "http://c.example", long), (4, "d", "short"), (5, "e", "short"),
             (6, "f", None), (7, "g", ""), (8, "h", other), (None, "i", other), (3, "http://c.example", long)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    packages = write_packages(df, str(tmp_path / "archives"))
    got = sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and r.payload.decode())
                  for r in read_packages(packages).collect()), key=repr)
    refers = {(1, long): 3, (2, long): 3, (None, other): 8}
    want = []
    for page, _, html in pages:
        content, to = html or "", refers.get((page, html))
        want.append((page, "revisit" if to else "response", to, len(content.encode()), hashlib.sha1(content.encode()).hexdigest(),
                     None if to else content.encode() and content or b""))
    assert got == sorted(want, key=repr)
    assert {r.url for r in read_packages(packages).collect()} >= {None, "http://a.example/%20b", "i"}


def test_no_pages_give_no_package(spark, tmp_path):
    none = write_packages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert none.count() == 0 and read_packages(none).count() == 0


@pytest.mark.parametrize("large", [False, True])
def test_directories_of_both_forms(tmp_path, monkeypatch, large):
    if large:
        # Small limits make the writer use the 64-bit form for a small file.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "made-up.zip"
    with zipfile.ZipFile(path, "w") as out:
        out.comment = b"a comment with PK\x05\x06 in it"
        out.writestr("first", b"one" * 20)
        out.writestr("packed", b"two" * 20, zipfile.ZIP_DEFLATED)
        out.writestr("third", b"three" * 20)
    with LocalFileSystem().open_input_file(str(path)) as file:
        members = {m.name: m for m in zip_members(file)}
        assert list(members) == ["first", "packed", "third"]
        assert file.read_at(100, member_start(file, members["third"])) == b"three" * 20
        with pytest.raises(ValueError):
            member_start(file, members["packed"])


def test_other_files_are_refused(tmp_path):
    path = tmp_path / "made-up.txt"
    path.write_bytes(b"no archive")
    with LocalFileSystem().open_input_file(str(path)) as file, pytest.raises(ValueError):
        zip_members(file)
