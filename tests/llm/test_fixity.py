"""Tests for lossless WARC round trips and fixity audits of deliberately corrupted replicas."""

from __future__ import annotations

import gzip
import re
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from muster.llm.fixity import MerkleTrees, audit_folders, compare_trees
from muster.llm.warc import RECORD_BOUNDARY, read_warc, write_warc
from tests.llm.samples import to_sorted_tuples, generate_text

RANGE_SIZES = (1 << 10, 1 << 13)
PAGES = [
    *[
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{generate_text(60, page_id)}</p>",
        )
        for page_id in range(300)
    ],
    *[
        (300, None, None),
        (None, "http://example.org/a\r\nb", ""),
        (301, "http://example.org/long", generate_text(30_000, 0)),
    ],
    *[(302, "http://example.org/twice", "same")] * 2,
    (
        303,
        "http://example.org/nested",
        f"quoting{RECORD_BOUNDARY}0\r\nWARC-Type: response",
    ),
]


def parse_records(data: bytes) -> list[tuple[str, bytes, bytes]]:
    """Return the target URI, payload and raw bytes of each record, splitting on Content-Length."""
    records = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        records.append(
            (fields["WARC-Target-URI"], rest[:length], data[: len(header) + length + 8])
        )
        data = rest[length + 4 :]
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    warc_dir = tmp_path_factory.mktemp("written") / "warc"
    archive_dir = tmp_path_factory.mktemp("archive") / "a copy [1]"
    pages_df = spark.createDataFrame(
        PAGES, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS file", "2 AS content")
    write_warc(pages_df.coalesce(1), str(warc_dir), datetime(2026, 2, 13))
    records = [
        raw for _, _, raw in parse_records(next(warc_dir.glob("part-*")).read_bytes())
    ]
    (archive_dir / "sub").mkdir(parents=True)
    for name, file_records in (
        ("a.warc", records[:200]),
        ("sub/b.warc", records[200:298]),
        ("c.warc", records[298:300]),
        ("odd.warc", records[300:]),
    ):
        (archive_dir / name).write_bytes(b"".join(file_records))
    return archive_dir


@pytest.fixture(scope="module")
def original(spark, archive, tmp_path_factory) -> MerkleTrees:
    location = str(tmp_path_factory.mktemp("trees") / "original")
    MerkleTrees.build(read_warc(spark, str(archive)), location, RANGE_SIZES)
    return MerkleTrees.load(spark, location)


def test_written_records_match_input_pages(archive):
    actual = [
        record[:2]
        for path in archive.rglob("*.warc")
        for record in parse_records(path.read_bytes())
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        ((url or "about:blank").replace("\r\n", "%0D%0A"), (html or "").encode())
        for _, url, html in PAGES
    )


def test_read_across_splits_preserves_file_bytes(spark, archive, configure):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    rows = read_warc(spark, str(archive)).orderBy("split", "position").collect()
    assert len({row.split for row in rows}) > 3
    for path in archive.rglob("*.warc"):
        contents = [
            row.content
            for row in rows
            if row.file == path.relative_to(archive).as_posix()
        ]
        assert RECORD_BOUNDARY.encode().join(contents) == path.read_bytes()


def test_gzipped_records_are_decompressed_on_read(spark, archive, tmp_path):
    data = (archive / "a.warc").read_bytes()
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(raw) for _, _, raw in parse_records(data))
    )
    rows = read_warc(spark, str(tmp_path)).orderBy("position").collect()
    assert RECORD_BOUNDARY.encode().join(row.content for row in rows) == data


def test_locates_corrupt_missing_moved_and_unexpected_records(
    spark, archive, original, tmp_path, configure
):
    replica = shutil.copytree(archive, tmp_path / "replica")
    a, b = (
        [raw for _, _, raw in parse_records((archive / name).read_bytes())]
        for name in ("a.warc", "sub/b.warc")
    )
    corrupt_offset = sum(map(len, a[:150])) + 400
    a[150] = a[150][:400] + b"\xff" + a[150][401:]
    a[20] = a[20].replace(b"WARC-Record-ID", b"WARC-Rec\0rd-ID")
    del b[95]
    (replica / "a.warc").write_bytes(b"".join(a))
    (replica / "sub/b.warc").write_bytes(b"".join(b))
    (replica / "c.warc").write_bytes(b"")
    (replica / "new.warc").write_bytes(a[7])
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    rows = compare_trees(
        original,
        MerkleTrees.build(read_warc(spark, str(replica)), range_bytes=RANGE_SIZES),
    ).collect()
    assert sorted(
        (row.file, int(row.target_uri.rpartition("/")[2]), row.finding) for row in rows
    ) == [
        ("a.warc", 20, "corrupt"),
        ("a.warc", 150, "corrupt"),
        ("c.warc", 298, "missing"),
        ("c.warc", 299, "missing"),
        ("new.warc", 7, "unexpected"),
        ("sub/b.warc", 295, "missing"),
        ("sub/b.warc", 296, "moved"),
        ("sub/b.warc", 297, "moved"),
    ]
    (corrupt_row,) = [row for row in rows if row.target_uri.endswith("/150")]
    assert (corrupt_row.offset, corrupt_row.length) == (
        corrupt_offset - 400 + len("WARC/1."),
        len(a[150]) - len(RECORD_BOUNDARY),
    )


def test_skips_lower_levels_when_root_hashes_match(spark, original, tmp_path):
    shutil.copytree(
        original.location, tmp_path / "trees", ignore=shutil.ignore_patterns("level-0")
    )
    original.level(0).limit(0).write.parquet(str(tmp_path / "trees" / "level-0"))
    assert (
        compare_trees(
            original, MerkleTrees.load(spark, str(tmp_path / "trees"))
        ).collect()
        == []
    )


def test_empty_archives_match_and_incomplete_trees_fail_to_load(spark, tmp_path):
    assert audit_folders(spark, str(tmp_path), str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        MerkleTrees.load(spark, str(tmp_path))
