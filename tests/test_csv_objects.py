"""Tests for reading CSV files using each file's own header.

All files are synthetic test data, including the corrupted ones.
"""

import csv
import gzip
import io
import random
import tracemalloc
from collections import Counter
from contextlib import nullcontext
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.problems import UnusableInput
from airledger.scratch import temporary_tables
from airledger.sources import csv_objects, csv_scan, inspection, objects
from airledger.sources.csv_objects import count_rows, read_columns, read_records
from airledger.sources.csv_scan import Uploads, scan_columns
from airledger.sources.inspection import inspect_files, readable_files
from airledger.sources.objects import (
    filter_data_objects,
    describe_objects,
    list_objects,
    list_objects_at,
    read_texts,
)
from airledger.sources.records import ANY_LINE_END, record_array, iter_record_spans
from tests.support import get_query_plan, collect_sorted_rows, write_files

CSV_FRAGMENTS = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "end", "é", "x"]


def parse_whole(text: str) -> list[list[str | None]]:
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [[field or None for field in record] for record in records]


def split_file(
    path, content: bytes, block_size: int, full_scan: bool
) -> tuple[list[dict], bool]:
    """Write a file and return its splits for `block_size`, and whether all blocks are UTF-8."""
    path.write_bytes(content)
    file_info = {
        "uri": f"file:{path}",
        "size_bytes": len(content),
        "line_ends": ANY_LINE_END,
    }
    blocks = [
        file_info | {"start": offset, "stop": min(offset + block_size, len(content))}
        for offset in range(0, len(content), block_size)
    ]
    with mock.patch.object(inspection, "PEEK_BYTES", 5):
        blocks = list(inspection._scan_blocks(blocks, full_scan, full_scan))
    (merged,) = inspection._merge_blocks([file_info | {"blocks": blocks}], full_scan)
    return [file_info | split for split in merged["pieces"]], all(
        block["is_utf8"] for block in blocks
    )


@pytest.mark.parametrize("is_counted", [True, False])
@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=1).map("".join),
    size=st.integers(1, 12),
)
def test_splits_of_any_size_match_whole_file_records(
    tmp_path_factory, is_counted, text, size
):
    path = tmp_path_factory.getbasetemp() / "pieces.csv"
    row_numbers, records = [], []
    for split in split_file(path, text.encode(), size, is_counted)[0]:
        split_records = record_array(
            list(
                iter_record_spans(csv_objects._iter_chunks(split), ANY_LINE_END, False)
            )
        )
        row_numbers += range(
            split["first_row_no"], split["first_row_no"] + len(split_records)
        )
        records += [
            parse_whole(record.decode()) for record in split_records.to_pylist()
        ]
    assert records == [[record] for record in parse_whole(text)]
    assert row_numbers == (
        list(range(len(records))) if is_counted else sorted(set(row_numbers))
    )
    assert row_numbers[:1] in ([], [0])


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([b'"', b"x", "é😀".encode(), b"\xf0\x9f", b"\x98"]), min_size=1
    ),
    size=st.integers(1, 9),
)
def test_per_block_utf8_validation_matches_whole_file(tmp_path_factory, parts, size):
    content = b"".join(parts)
    _, is_utf8 = split_file(
        tmp_path_factory.getbasetemp() / "bytes.csv", content, size, True
    )
    assert is_utf8 == (content.decode(errors="replace").encode() == content)


def test_parsed_fields_are_independent_of_split_size_and_line_endings(spark, tmp_path):
    rng, fragments = random.Random(0), [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "é",
        "#",
        "\0",
        "%+",
    ]
    fragments += ["\ufeff", "\uffff"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in "abc"]
        for _ in range(1500)
    ]
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    ]
    edge_cases = [
        '"Big" Park',
        'a"b',
        '"q" ',
        ' "s"',
        '""x',
        '"a"b"c',
        "\ufeffx",
        "x\uffffy",
        "",
        " ",
    ]
    lines += [
        ",".join(rng.choices(edge_cases, k=rng.randint(2, 4))) for _ in range(500)
    ]

    def write_and_read(
        name: str, line_endings: list[str], split_bytes: int
    ) -> list[tuple]:
        content = "".join(
            line + rng.choice(line_endings) for line in ["\ufeff", "a,b,c", *lines]
        )
        listing_df = list_objects(
            spark, write_files(tmp_path / name, {"a.csv": content})
        )
        return collect_sorted_rows(
            Uploads.of(listing_df, [], split_bytes).rows(), "a", "b", "c"
        )

    scanned_rows = write_and_read("scanned", ["\n"], 10**9)
    assert len(scanned_rows) == 2000 and {
        tuple(x or None for x in row) for row in rows
    } <= set(scanned_rows)
    assert write_and_read("split", ["\n"], 2000) == scanned_rows
    assert write_and_read("mixed", ["\n", "\r\n", "\r"], 10**9) == scanned_rows


@pytest.mark.parametrize("wanted", ["abc", "a", "c"])
def test_native_scan_of_crlf_files_matches_record_reader(
    spark, tmp_path, capsys, wanted
):
    rng, fragments = random.Random(1), [
        '"',
        ",",
        "\r\n",
        " ",
        "\\",
        "é",
        "#",
        "\0",
        "x",
    ]
    edge_cases = [
        '"Big" Park',
        'a"b',
        '"q" ',
        ' "s"',
        '""x',
        '"a"b"c',
        '"a" "b"',
        "plain",
        "",
        " ",
    ]

    def make_field() -> str:
        text = "".join(rng.choices(fragments, k=rng.randint(0, 4)))
        return rng.choice(['"' + text.replace('"', '""') + '"', rng.choice(edge_cases)])

    def make_csv(n_lines: int) -> str:
        lines = [
            ",".join(make_field() for _ in range(rng.randint(0, 4)))
            for _ in range(n_lines)
        ]
        prefix = rng.choice(["", "\ufeff", "\r\n"])
        suffix = rng.choice(["", "\r\n"])
        return prefix + "\r\n".join(["a,b,c", *lines]) + suffix

    files = {f"{n}.csv": make_csv(n) for n in [*range(20), 20_000]}
    listing_df = list_objects(spark, write_files(tmp_path, files))
    scanned_df = scan_columns(inspect_files(listing_df, line_check="whole"), wanted)
    assert "Arrow" not in get_query_plan(scanned_df, capsys)
    record_reader_df = scan_columns(inspect_files(listing_df), wanted)
    assert Counter(collect_sorted_rows(scanned_df)) == Counter(
        collect_sorted_rows(record_reader_df)
    )


def test_crlf_can_span_inspection_and_parser_buffer_boundaries(spark, tmp_path, capsys):
    lines = '"x"\r\ny\r\n"B" P\r\n"a\r\nb"\r\n\r\n""\r\n'
    repeats = 2**20 // len(lines) + 1000
    offsets = range(1, len(lines) + 1)
    files = {
        f"{offset}.csv": f"a\r\nz{',' * offset}\r\n{lines * repeats}"
        for offset in offsets
    }
    df = Uploads.of(list_objects(spark, write_files(tmp_path, files)), []).rows()
    expected = dict.fromkeys(["x", "y", '"B" P', "a\r\nb", None], repeats * len(files))
    assert "Arrow" not in get_query_plan(df, capsys)
    assert dict(df.groupBy("a").count().collect()) == expected | {"z": len(files)}


@pytest.mark.parametrize("usual", ["\n", "\r\n"])
def test_mixed_line_endings_are_detected_late_in_file(spark, tmp_path, usual):
    padding = f"0,x{usual}" * inspection.PEEK_BYTES
    files = {
        f"{name}.csv": f"a,b{usual}{padding}1,y{eol}{eol}2,z{eol}{padding}"
        for name, eol in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items()
    }
    bodies_df = spark.createDataFrame(
        [(key, len(text), text.encode()) for key, text in files.items()],
        "object_key string, size_bytes bigint, body binary",
    )
    gzip_files = {"cr.csv.gz": gzip.compress(files["cr.csv"].encode())}
    listing_df = list_objects(spark, write_files(tmp_path, files | gzip_files))
    for source_df, split_bytes in [
        (listing_df, 10**9),
        (listing_df, 40_000),
        (bodies_df, 10**9),
    ]:
        df = Uploads.of(source_df, [], split_bytes).rows()
        expected = [
            (key, *row)
            for key in sorted(files | gzip_files if source_df is listing_df else files)
            for row in [
                ("0", "x", 2 * inspection.PEEK_BYTES),
                ("1", "y", 1),
                ("2", "z", 1),
            ]
        ]
        assert (
            sorted(collect_sorted_rows(df.groupBy("_input_file", "a", "b").count()))
            == expected
        )


@pytest.mark.parametrize(
    "end, line_check, check_encoding, line_sep, reads_all",
    [
        ("\n", "whole", False, "\n", True),
        ("\n", "whole", True, "\n", True),
        ("\n", "start", False, "\n", False),
        ("\r\n", "whole", False, "\r\n", True),
        ("\r", "whole", False, None, False),
        ("\n", None, False, None, False),
    ],
)
def test_inspection_reads_file_at_most_once_and_only_as_far_as_needed(
    monkeypatch, end, line_check, check_encoding, line_sep, reads_all
):
    stream = io.BytesIO(f"a,b{end}".encode() * 2 * 10**6)
    open_mock = mock.Mock(return_value=nullcontext(stream))
    monkeypatch.setattr(inspection, "open_content", open_mock)
    file_info = {"uri": "file:/a.csv", "is_large": False}
    (result,) = inspection._inspect([file_info], check_encoding, False, line_check)
    assert result["line_sep"] == line_sep and open_mock.call_count == 1
    assert stream.tell() == (
        len(stream.getvalue()) if reads_all else inspection.PEEK_BYTES
    )


def test_standard_files_use_native_scan_with_column_pruning(
    spark, tmp_path, capsys, monkeypatch
):
    files = {
        "1.csv": "a,b,c\n1,2,3\n",
        "é +%.csv": "a,x,c\n4,5,6\n",
        "3.csv": "c,b\n7,8\n",
    }
    listing_df = list_objects(spark, write_files(tmp_path, files))
    inspected_df = inspect_files(listing_df, line_check="whole")
    scanned_df = scan_columns(inspected_df, ["c", "a"])
    expected = [("3", "1", "1.csv"), ("6", "4", "é +%.csv"), ("7", None, "3.csv")]
    plan = get_query_plan(scanned_df, capsys)
    assert (
        "ReadSchema: struct<c0:string,c2:string>" in plan
        and plan.count("ReadSchema") == 2
    )
    assert "Arrow" not in plan and collect_sorted_rows(scanned_df) == expected

    monkeypatch.setattr(csv_scan, "MOST_SCANS", 1)
    assert collect_sorted_rows(scan_columns(inspected_df, ["c", "a"])) == expected


def test_reads_files_with_special_names(spark, tmp_path):
    names = ["_a.csv", "10:30.csv", "b.csv._COPYING_", "{c,d}*.csv"]
    listing_df = list_objects(
        spark, write_files(tmp_path, dict.fromkeys(names, "n\n1\n"))
    )
    assert collect_sorted_rows(Uploads.of(listing_df, []).rows()) == [
        ("1", name) for name in sorted(names)
    ]


def test_many_files_are_listed_and_read_without_collecting_names_to_driver(
    spark, tmp_path, monkeypatch, capsys
):
    root = write_files(tmp_path, {f"{n}.csv": f"n\n{n}\n" for n in range(5)})
    monkeypatch.setattr(objects, "FEW_OBJECTS", 4)
    monkeypatch.setattr(inspection, "FEW_OBJECTS", 4)
    monkeypatch.setattr(csv_scan, "MOST_SCANNED_FILES", 4)
    uploads = Uploads.of(listing_df := list_objects(spark, root), [])
    assert listing_df.inputFiles() and uploads.files.inputFiles()
    assert "Scan csv" not in get_query_plan(uploads.rows(), capsys)
    assert collect_sorted_rows(uploads.rows()) == [
        (str(n), f"{n}.csv") for n in range(5)
    ]


def test_flat_directory_is_listed_in_constant_memory(tmp_path):
    write_files(
        tmp_path, {f"{n}.csv" if n % 2 else f"{n}/a.csv": "" for n in range(4000)}
    )
    tracemalloc.start()
    entry_count = sum(
        1 for _ in objects._expand_folders([{"object_key": ""}], f"file:{tmp_path}", 1)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_count == 4000 and peak_bytes < 40_000


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_large_file_is_read_in_parallel_and_preserves_row_numbers(spark, tmp_path, end):
    rng = random.Random(3)
    fields = ['"two\nlines"', '"a ""b"",\r\n\n"', "plain", '5" pipe', "é", ""]
    large_csv = f"a,b{end}" + "".join(
        f"{n},{rng.choice(fields)}{end}" + end * (n % 50 == 0) for n in range(400)
    )
    files = {
        "large.csv": "\ufeff" + large_csv,
        "small.csv": "b\n1\n",
        "bad.csv": large_csv.encode() + b"\xff",
    }
    inspected_df = inspect_files(
        list_objects(spark, write_files(tmp_path, files)), split_bytes=200
    )

    metadata_by_key = {row.object_key: row for row in inspected_df.collect()}
    assert (
        len(metadata_by_key["large.csv"].pieces) > 10
        and metadata_by_key["small.csv"].pieces is None
    )
    assert {key: row.is_utf8 for key, row in metadata_by_key.items()} == dict.fromkeys(
        files, True
    ) | {"bad.csv": False}
    records_df = read_records(inspected_df.filter("object_key = 'large.csv'"))
    assert collect_sorted_rows(records_df, "row_no", "cells") == list(
        enumerate(parse_whole(large_csv))
    )
    assert collect_sorted_rows(count_rows(inspected_df)) == [
        ("bad.csv", 401),
        ("large.csv", 400),
        ("small.csv", 1),
    ]


def test_columns_are_aligned_by_name_and_extra_columns_are_preserved(spark, tmp_path):
    files = {
        "one.csv": 'a,b\n007,"q""x, y"\nshort\n',
        "x/two.csv": "b,a,A,row_no,a\r\n n/a ,2,3,4,5,surplus",
        "x/three.csv.gz": gzip.compress(b"a\nzipped\n"),
    }
    inspected_df = inspect_files(list_objects(spark, write_files(tmp_path, files)))
    selected_df = read_columns(inspected_df, ["a", "A", "b", "row_no"])
    assert selected_df.columns == ["object_key", "row_no", "a", "A_", "b", "row_no_"]
    assert collect_sorted_rows(selected_df) == [
        ("one.csv", 1, "007", None, 'q"x, y', None),
        ("one.csv", 2, "short", None, None, None),
        ("x/three.csv.gz", 1, "zipped", None, None, None),
        ("x/two.csv", 1, "2", "3", " n/a ", "4"),
    ]
    with_extras_df = read_columns(inspected_df, ["b"], keep_others=True).orderBy(
        "object_key", "row_no"
    )
    assert [row.other_cells for row in with_extras_df.collect()] == [
        {"a": "007"},
        {"a": "short"},
        {"a": "zipped"},
        {"a": "2", "A": "3", "row_no": "4"},
    ]


def test_reads_all_fields_with_thousands_of_distinct_column_names(spark, tmp_path):
    def make_csv(n: int) -> str:
        return ",".join(f"c{n}_{k}" for k in range(6)) + "\n1,2,3,4,5,6\n"

    root = write_files(tmp_path, {f"{n}.csv": make_csv(n) for n in range(340)})
    df = read_columns(
        inspect_files(list_objects(spark, root)), ["c0_0"], keep_others=True
    )
    assert sum(len(row.other_cells) for row in df.collect()) == 340 * 6 - 1


def test_each_file_is_parsed_with_its_own_column_count(spark, tmp_path):
    rows = {f"{n:02}.csv": [str(k) for k in range(n)] for n in range(1, 20)}
    files = {
        key: ",".join(row) + "\n" + ",".join(row) + ",surplus"
        for key, row in rows.items()
    }
    records_df = read_records(
        inspect_files(list_objects(spark, write_files(tmp_path, files)))
    )
    assert collect_sorted_rows(
        records_df.filter("row_no = 1"), "object_key", "cells"
    ) == list(rows.items())


def test_all_skipped_files_are_reported(spark, tmp_path, caplog):
    root = write_files(
        tmp_path, {f"{n}.csv": b"\xff" for n in range(50)} | {"ok.csv": "a"}
    )
    with temporary_tables():
        assert readable_files(list_objects(spark, root)).count() == 1
    report_dir = caplog.text.rpartition("all of them are in ")[2].strip()
    assert spark.read.parquet(report_dir).distinct().count() == 50


def test_deeply_nested_directories_are_listed_in_parallel(spark, tmp_path):
    root = write_files(tmp_path, {f"2024/03/01/{n}/a.csv": "x" for n in range(100)})
    listing_df = list_objects(spark, root, budget=8)
    assert listing_df.count() == 100 and len(listing_df.inputFiles()) > 3


@pytest.mark.parametrize(
    "path, keys",
    [
        ("a/1.csv", ["1.csv"]),
        ("a", ["1.csv", "2.csv"]),
        ("*/[!1].csv", ["a/2.csv", "b+/3.csv"]),
        ("{b+,c}", ["b+/3.csv"]),
        ("?/*", ["a/1.csv", "a/2.csv"]),
    ],
)
def test_listing_accepts_file_directory_or_glob(spark, tmp_path, path, keys):
    write_files(
        tmp_path, dict.fromkeys(["a/1.csv", "a/2.csv", "a/_SUCCESS", "b+/3.csv"], "x")
    )
    assert collect_sorted_rows(
        list_objects_at(spark, f"{tmp_path}/{path}"), "object_key"
    ) == [(k,) for k in keys]


def test_listing_is_recursive_and_ignores_trailing_slash(spark, tmp_path):
    files = {
        "a.csv": "x",
        "d/e/f/date=2022-04-01/b [1].csv": "xy",
        "d/c.parquet": "x",
        "d/_SUCCESS": "",
        "d/z": "",
    }
    root = write_files(tmp_path / "in", files)
    write_files(tmp_path / "in_enriched", {"other.csv": "x"})
    listing_df = list_objects(spark, root)
    assert collect_sorted_rows(describe_objects(listing_df, "in/", "out")) == [
        ("in/a.csv", 1, None, None, "out/a.csv"),
        ("in/d/_SUCCESS", 0, "hidden", None, None),
        ("in/d/c.parquet", 1, "parquet", None, None),
        (
            "in/d/e/f/date=2022-04-01/b [1].csv",
            2,
            None,
            "2022-04-01",
            "out/d/e/f/date=2022-04-01/b [1].csv",
        ),
        ("in/d/z", 0, "empty", None, None),
    ]
    assert collect_sorted_rows(
        list_objects(spark, root + "/", budget=1)
    ) == collect_sorted_rows(listing_df)
    assert filter_data_objects(listing_df).count() == 2
    with pytest.raises(FileNotFoundError):
        list_objects(spark, f"{root}/absent")


def test_read_texts_returns_full_content_of_requested_objects(spark, tmp_path):
    files = {"k": "hello", "d/empty": "", "d/marks": "\ufeff a\r\n", "bad": b"\xff"}
    root = write_files(tmp_path / "bucket", files)
    write_files(tmp_path, {"outside": "secret"})
    requested_keys = [
        "k",
        "k",
        "d/empty",
        "d/marks",
        "d/",
        "bad",
        "d",
        "K",
        "../outside",
        "k/",
        None,
    ]
    requests_df = spark.createDataFrame(
        [*enumerate(requested_keys), (0, "k")], "request_id bigint, object_key string"
    )

    actual = collect_sorted_rows(
        read_texts(requests_df, root), "request_id", "outcome", "content"
    )
    expected_ok = [
        ("ok", content) for content in ("hello", "hello", "", "\ufeff a\r\n", "")
    ]
    assert [row[1:] for row in actual] == [
        *expected_ok,
        ("not_utf8", None),
        *[("missing", None)] * 5,
    ]
    with pytest.raises(UnusableInput, match="'bad', outcome='not_utf8'"):
        read_texts(requests_df, root, strict=True)
