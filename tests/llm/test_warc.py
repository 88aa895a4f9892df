"""Tests for WARC I/O and fixity audits, using synthetic pages and simulated corruption."""

import gzip
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.texts import generate_words
from yearline.llm.fixity import build_forest, locate_corruption, mismatching_nodes
from yearline.llm.warc import read_warc, write_warc

DATE = "2025-01-01T00:00:00Z"
EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "https://site.example/a b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\né\r\n\r\n"),
    *[(2, "https://site.example/", "")] * 2,
    (3, "https://site.example/long", " ".join(generate_words(0, 200_000))),
]


def _make_pages_df(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table.append_column("record", table["url"])).coalesce(
        1
    )


def _collect_findings(forest) -> list[tuple]:
    columns = ("replica", "archive", "offset", "finding", "repair_from")
    return sorted(map(tuple, locate_corruption(forest).select(*columns).collect()))


def test_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    manifest_df = write_warc(
        _make_pages_df(spark, EDGE_CASE_PAGES), tmp_path.as_uri(), DATE
    )
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.payload.decode() for row in records] == [
        html or "" for *_, html in EDGE_CASE_PAGES
    ]
    assert [row[:-1] for row in records] == sorted(map(tuple, manifest_df.collect()))

    (path,) = tmp_path.iterdir()
    assert gzip.decompress(path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:>\r\n"
        b"WARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Target-URI: about:blank\r\n"
        b"Content-Type: text/html; charset=utf-8\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/1.1"
    )
    with pytest.raises(FileExistsError):
        write_warc(_make_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path), DATE)


def test_audit_locates_exactly_the_corrupted_records(spark, tmp_path):
    pages = [
        (n, f"https://site.example/{n}", " ".join(generate_words(n, 200)))
        for n in range(400)
    ]
    dir_a = str(tmp_path / "first")
    dir_b = str(tmp_path / "second")
    manifest_df = write_warc(
        _make_pages_df(spark, pages), dir_a, DATE, max_bytes=80_000
    )
    entries = manifest_df.orderBy("archive", "offset").collect()
    bit_flipped, truncated, extended, intact, missing = (
        [row for row in entries if row.archive == name]
        for name in sorted({row.archive for row in entries})
    )
    shutil.copytree(dir_a, dir_b, ignore=shutil.ignore_patterns(missing[0].archive))

    def corrupt_archive(replica_dir: str, entry, transform) -> None:
        path = Path(replica_dir, entry.archive)
        path.write_bytes(transform(path.read_bytes()))

    def flip_bit_at(pos: int):
        return lambda data: data[:pos] + bytes([data[pos] ^ 1]) + data[pos + 1 :]

    corrupt_archive(dir_b, bit_flipped[5], flip_bit_at(bit_flipped[5].offset + 200))
    # Byte 4 of a gzip member is in the MTIME header field, which the gzip checksum does not cover.
    corrupt_archive(dir_a, bit_flipped[60], flip_bit_at(bit_flipped[60].offset + 4))
    corrupt_archive(dir_b, truncated[0], lambda data: data[: truncated[-2].offset + 10])
    corrupt_archive(dir_b, extended[0], lambda data: data + data[: extended[0].length])

    replicas = {
        "a": read_warc(spark, dir_a),
        "b": read_warc(spark, dir_b),
        "manifest": manifest_df,
    }
    forest = build_forest(replicas, leaf_bytes=2048, fanout=4)
    expected = [
        ("a", *bit_flipped[60][:2], "altered", "b"),
        ("b", *bit_flipped[5][:2], "unreadable", "a"),
        ("b", *truncated[-2][:2], "unreadable", "a"),
        ("b", *truncated[-1][:2], "missing", "a"),
        (
            "b",
            extended[0].archive,
            extended[-1].offset + extended[-1].length,
            "unexpected",
            None,
        ),
        *(("b", *entry[:2], "missing", "a") for entry in missing),
    ]
    assert _collect_findings(forest) == expected

    roots, *_, leaves = (
        set(map(tuple, level_df.collect())) for level_df in mismatching_nodes(forest)
    )
    assert len(forest.levels) == 4
    assert len(roots) == 4 and (intact[0].archive, 0) not in roots
    assert leaves == {(archive, offset // 2048) for _, archive, offset, *_ in expected}


def test_same_filename_in_different_subdirectories_is_audited_separately(
    spark, tmp_path
):
    dir_a = tmp_path / "first copy"
    dir_b = tmp_path / "second"
    subdirs = ["crawl=1", "segments/50% done/warc"]
    for subdir in subdirs:
        write_warc(
            _make_pages_df(spark, EDGE_CASE_PAGES[:1]), str(dir_a / subdir), DATE
        )
    shutil.copytree(dir_a, dir_b)
    (truncated_path,) = (dir_b / subdirs[1]).iterdir()
    truncated_path.write_bytes(truncated_path.read_bytes()[:-1])

    replicas = {
        "a": read_warc(spark, f"{dir_a}/"),
        "b": read_warc(spark, dir_b.as_uri()),
    }
    archive_names = [f"{subdir}/{truncated_path.name}" for subdir in subdirs]
    assert sorted(row.archive for row in replicas["a"].collect()) == archive_names
    assert _collect_findings(build_forest(replicas)) == [
        ("b", archive_names[1], 0, "unreadable", "a")
    ]


def test_audit_flags_conflicting_versions_and_ignores_duplicates_and_null_keys(spark):
    def make_replica_df(*entries):
        rows = [
            (*location, 1, digest, True, None, None) for *location, digest in entries
        ]
        return spark.createDataFrame(rows, read_warc(spark, "/nowhere", False).schema)

    replica_a_df = make_replica_df(
        ("f", 0, "x"), ("f", 0, "x"), ("f", 1, "y"), (None, 2, "z"), ("f", None, "z")
    )
    replica_b_df = make_replica_df(("f", 0, "x"), ("f", 1, "other"))
    findings = _collect_findings(build_forest({"a": replica_a_df, "b": replica_b_df}))
    assert findings == [(name, "f", 1, "disputed", None) for name in "ab"]


def test_empty_input(spark, tmp_path):
    manifest_df = write_warc(_make_pages_df(spark, []), str(tmp_path), DATE)
    assert (
        _collect_findings(
            build_forest({"a": read_warc(spark, str(tmp_path)), "b": manifest_df})
        )
        == []
    )
