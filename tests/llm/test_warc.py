"""Test that WARC archives round-trip and their capture index is globally sorted. All URLs are fictitious."""

import gzip
from collections import Counter
from datetime import UTC, datetime
from itertools import islice

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, timestamp_seconds

from graftwood.llm import warc
from graftwood.llm.capture_index import index_captures, merge_runs
from graftwood.llm.jobs import archived_captures
from graftwood.llm.sorted_runs import MERGE_WAYS
from graftwood.llm.warc import read_archives, write_archives
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_PAGES, make_df, generate_text, read_rows
from tests.support import assert_same_rows, rows_of, session_settings


def test_entries_match_brute_force(spark, corpus):
    rows = rows_of(archived_captures(spark, corpus))
    assert_same_rows(
        [row[:5] for row in rows],
        list(brute_force.build_archive_entries(read_rows(corpus, "pages"))),
    )
    sorted_rows = sorted(rows, key=lambda row: row[6])
    assert [row[6] for row in sorted_rows] == list(range(1, len(rows) + 1))
    assert [row[5] for row in sorted_rows] == sorted(row[5] for row in rows)


def test_offsets_point_to_valid_warc_records(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archives(
        make_df(spark, "pages", EDGE_CASE_PAGES),
        str(archive_dir),
        datetime(2021, 3, 4, 5, 6, 7, tzinfo=UTC),
    )
    records = read_archives(spark, str(archive_dir)).collect()
    response_ids = {
        record.record_id for record in records if record.record_type == "response"
    }
    payloads = {
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    }
    for record in records:
        gzip_member = (archive_dir / record.file).read_bytes()[
            record.offset : record.offset + record.length
        ]
        header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version_line, *field_lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in field_lines)
        assert (version_line, fields["WARC-Date"]) == (
            "WARC/1.1",
            "2021-03-04T05:06:07Z",
        )
        assert body[
            int(fields["Content-Length"]) :
        ] == b"\r\n\r\n" and record.file.endswith(".warc.gz")
        if fields["WARC-Type"] == "response":
            assert (record.page_id, bytes(record.payload)) in payloads and body[
                :-4
            ].endswith(record.payload)
        else:
            assert fields["WARC-Refers-To"] in response_ids and record.payload is None


def test_small_and_very_large_payloads_are_written_in_full(spark, tmp_path):
    rows = [
        (1, "a://b", "ab"),
        (2, "a://b", "ab"),
        (3, "a://b", "abc"),
        (4, "a://b", "abc"),
        (5, None, "x" * 2**24),
    ]
    write_archives(
        make_df(spark, "pages", rows).coalesce(1),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    records_df = read_archives(spark, str(tmp_path / "out"), payloads=False)
    assert sorted(
        rows_of(records_df.select("page_id", "payload_bytes", "refers_to"))
    ) == [
        (1, 2, None),
        (2, 2, None),
        (3, 3, None),
        (4, 3, 3),
        (5, 2**24, None),
    ]


def test_archive_rolls_over_after_reaching_size_limit(spark, tmp_path):
    rows = [
        (n, "a://b", generate_text(n, 5000 if n % 10 == 3 else 50)) for n in range(60)
    ]
    archive_dir = tmp_path / "out"
    write_archives(
        make_df(spark, "pages", rows).coalesce(1), str(archive_dir), archive_bytes=4000
    )
    records = read_archives(spark, str(archive_dir)).collect()
    assert (
        sorted(
            (record.page_id, record.url, record.payload.decode()) for record in records
        )
        == rows
    )
    assert max(record.offset for record in records) < 4000
    assert (
        sum(path.stat().st_size < 4000 for path in archive_dir.glob("*.warc.gz")) <= 1
    )


@pytest.mark.parametrize("fault", ["cut short", "does not match its digest"])
def test_corrupt_archive_raises_error(spark, tmp_path, fault):
    write_archives(
        make_df(spark, "pages", [(1, "a://b", "payload")]).coalesce(1),
        str(tmp_path / "sound"),
    )
    (valid_bytes,) = [
        path.read_bytes() for path in (tmp_path / "sound").glob("*.warc.gz")
    ]
    # Simulate corruption by altering the payload or truncating the file.
    altered_bytes = gzip.compress(
        gzip.decompress(valid_bytes).replace(b"\npayload", b"\nPAYLOAD")
    )
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(
        valid_bytes[:-9] if fault == "cut short" else altered_bytes
    )
    with pytest.raises(Exception, match=fault):
        read_archives(spark, str(tmp_path / "damaged")).collect()


def test_task_retries_do_not_duplicate_records(spark, tmp_path, monkeypatch):
    map_partitions = warc.map_partitions
    archive_dir = tmp_path / "out"

    def map_partitions_with_retries(df, partition_fn, schema):
        """Simulate three attempts: one stops after two archives, one finishes but loses its result, and one succeeds."""
        archive_dir.mkdir()
        map_partitions(
            df, lambda batches: islice(partition_fn(batches), 2), schema
        ).collect()
        map_partitions(df, partition_fn, schema).collect()
        return map_partitions(df, partition_fn, schema)

    monkeypatch.setattr(warc, "map_partitions", map_partitions_with_retries)
    pages_df = make_df(
        spark, "pages", [(n, "a://b", generate_text(n % 80, 50)) for n in range(90)]
    ).repartition(3, "page_id")
    write_archives(pages_df, str(archive_dir), archive_bytes=2_000)
    assert sorted(
        row.page_id for row in read_archives(spark, str(archive_dir)).collect()
    ) == list(range(90))
    manifest = pq.read_table(archive_dir / warc.MANIFEST).to_pylist()
    file_sizes = {
        path.name: path.stat().st_size
        for path in archive_dir.iterdir()
        if path.is_file()
    }
    assert {row["file"]: row["n_bytes"] for row in manifest} == file_sizes
    assert sum(row["n_records"] for row in manifest) == 90


@pytest.mark.parametrize("ways", [MERGE_WAYS.default, 4])
def test_capture_numbering_continues_across_range_partitions(
    spark, tmp_path, large_scale_plans, ways
):
    urls = [
        "https://www.Hot.example/a#top",
        "http://hot.example/a",
        "http://m.hot.example/",
        "http://a.test?q",
    ]
    pages_df = make_df(
        spark, "pages", [(n, urls[n % 4], f"version {n}") for n in range(200)]
    ).repartition(5)
    write_archives(
        pages_df, str(tmp_path / "out"), timestamp_seconds(col("page_id") * 37 % 200)
    )
    with session_settings(spark, {MERGE_WAYS.setting: ways}):
        captures_df = read_archives(spark, str(tmp_path / "out")).drop("payload")
        index_rows = index_captures(captures_df).orderBy("position").collect()
    url_keys = ["example,hot)/a", "example,hot)/a", "example,hot,m)/", "test,a)/?q"]
    capture_counts, expected = Counter(), []
    for position, n in enumerate(
        sorted(range(200), key=lambda n: (url_keys[n % 4], n * 37 % 200)), 1
    ):
        capture_counts[url_keys[n % 4]] += 1
        expected.append((position, n, url_keys[n % 4], capture_counts[url_keys[n % 4]]))
    assert [
        (row.position, row.page_id, row.url_key, row.capture_no) for row in index_rows
    ] == expected


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)
