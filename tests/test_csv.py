"""Tests for reading and writing contact CSVs. All contacts and malformed files are synthetic."""

import csv
import gzip
import random

import pytest

from profilecast.audits.uploads import csv_header_audit
from profilecast.sources.contact_csv import (
    NULL_VALUES,
    build_object_uri,
    read_contact_csv,
    write_contact_csv,
)
from profilecast.sources.csv_files import (
    explode_csv_records,
    read_csv_folder,
    load_files,
    parse_csv_files,
)
from profilecast.sources.csv_ranges import UnreadableCsvError
from profilecast.sources.schemas import PROFILE_COLUMNS
from profilecast.uploads.queries import read_csv_files
from tests.support.expected import (
    bag,
    get_known_column_values,
    parse_csv,
    parse_upload_files,
)


@pytest.fixture(params=["128m", "16"], ids=["one range", "many ranges"])
def any_ranges(request, settings):
    settings({"spark.sql.files.maxPartitionBytes": request.param})


def generate_random_text(rng, tokens, token_limit):
    return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))


def quoted(cell):
    return '"' + cell.replace('"', '""') + '"'


def normalize_record(header, record):
    return [
        None if cell in NULL_VALUES else cell
        for cell in get_known_column_values(header, record)
    ]


def build_expected_rows(parsed_files):
    return [
        (key, row_no, *normalize_record(parsed[0], record))
        for key, parsed in parsed_files.items()
        if parsed
        for row_no, record in enumerate(parsed[1], start=1)
    ]


@pytest.mark.parametrize("range_bytes", ["128m", "3k"])
def test_round_trip_preserves_arbitrary_cells(spark, tmp_path, settings, range_bytes):
    settings({"spark.sql.files.maxPartitionBytes": range_bytes})
    rng = random.Random(2)
    tokens = [*'",\n\r\\ \t#0a🙂\x00', "\r\n", "NA", "\N{BYTE ORDER MARK}"]
    texts = [generate_random_text(rng, tokens, 6) for _ in range(3000)]
    rows = [(text, i, texts[i - 1]) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "email string, row_no bigint, first_name string")
    write_contact_csv(df, str(tmp_path))

    result_df = read_contact_csv(spark, str(tmp_path), "row_no", missing=[""])
    expected = [(a or None, i, b or None) for a, i, b in rows]
    assert bag(result_df.select(df.columns).collect()) == bag(expected)
    stdlib_rows = []
    for part in tmp_path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == df.columns
        stdlib_rows += [(a, int(i), b) for a, i, b in records]
    assert bag(stdlib_rows) == bag(rows)


def test_columns_are_matched_by_exact_name(spark, tmp_path, any_ranges):
    path = tmp_path / "contacts.csv"
    text = 'phone,Email,email,,email,a.b\r\n007,x,"a\r\nb",,y,z\r\n\r\nNA,x,Null\r\n'
    path.write_bytes(text.encode("utf-8-sig"))
    df = read_contact_csv(spark, build_object_uri("", str(path), "file"))
    assert df.columns == ["row_no", *PROFILE_COLUMNS]
    rows = df.orderBy("row_no").select("phone", "email", "external_id").collect()
    assert rows == [("007", "a\r\nb", None), (None, "Null", None)]


def test_splits_file_with_arbitrary_quoting_into_ranges(spark, tmp_path, settings):
    rng = random.Random(4)
    tokens = [*'""",,\n\n\rab', "\r\n"]
    header_line = "email,phone,first_name\n"
    candidates = (generate_random_text(rng, tokens, 14) + "\n" for _ in range(4000))
    parts = [part for part in candidates if parse_csv(header_line + part)]
    parts.insert(500, 'long,"' + "spans, several ranges\n" * 200 + '",end\n')
    path = tmp_path / "large.csv"
    path.write_bytes((header_line + "".join(parts)).encode())
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 30

    header, records = parse_csv(header_line + "".join(parts))
    actual = sorted(read_contact_csv(spark, str(path)).collect())
    assert [list(row[1:]) for row in actual] == [
        normalize_record(header, record) for record in records
    ]


def test_rows_are_numbered_across_files_in_filename_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('email\n"two\nlines"\nb\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"\nemail\nc"))
    rows = read_contact_csv(spark, str(tmp_path)).select("row_no", "email").collect()
    assert sorted(rows) == [(1, "two\nlines"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_header_and_cells_can_span_part_files(spark, tmp_path, any_ranges, end):
    cells = ["a", f'a longer first line{end}{end}"b",{end}email{end}c', "d\r\ne", "f"]
    text = end.join(
        [f'"a{end}{end}memo",email', *(f"x,{quoted(cell)}" for cell in cells)]
    )
    *lines, last_line = text.split(end)
    for i, part in enumerate(["", *(line + end for line in lines), last_line, ""]):
        (tmp_path / f"part-{i:02}").write_bytes(part.encode())
    df = read_contact_csv(spark, str(tmp_path), in_parts=True).select("row_no", "email")
    assert sorted(df.collect()) == list(enumerate(cells, start=1))


@pytest.mark.parametrize(
    ("parts", "problem"),
    [
        (["email\nhal", "f\n"], "not cut at one line end"),
        (["email\n", '"a\r', 'b"\n'], "not cut at one line end"),
        (['email\n"open\n', "b\n"], "never closes"),
        (["\n", "\n"], "no header"),
    ],
)
def test_malformed_part_files_raise(spark, tmp_path, parts, problem):
    for i, part in enumerate(parts):
        (tmp_path / f"part-{i}").write_bytes(part.encode())
    with pytest.raises(UnreadableCsvError, match=problem):
        read_contact_csv(spark, str(tmp_path), in_parts=True)


def test_cell_can_span_arrow_batches_within_range(spark, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    cells = ["a", '\n\n"\n\n,\n\n', "b\n", "c\n\n\nd"]
    (tmp_path / "a.csv").write_text(
        "email\n" + "\n".join(quoted(cell) for cell in cells)
    )
    rows = read_contact_csv(spark, str(tmp_path)).select("row_no", "email").collect()
    assert sorted(rows) == list(enumerate(cells, start=1))


def test_task_consumes_all_input_before_yielding_records(spark, tmp_path, input_first):
    cells = ["a", "b\nc", "한" * 1_000_000, "d\n\n\ne", "f"]
    (tmp_path / "a.csv").write_bytes("\n".join(["email", *map(quoted, cells)]).encode())
    rows = read_contact_csv(spark, str(tmp_path)).select("row_no", "email").collect()
    assert sorted(rows) == list(enumerate(cells, start=1))


@pytest.mark.parametrize(("first_end", "end"), [("\n", "\r"), ("\r", "\n")])
def test_file_is_partitioned_when_header_has_different_line_endings(
    spark, tmp_path, settings, first_end, end
):
    settings({"spark.sql.files.maxPartitionBytes": "50k"})
    header = "email," + quoted(f"memo{first_end}" * 14_000)
    cells = [f"{i:099}" for i in range(5000)]
    (tmp_path / "a.csv").write_bytes(end.join([header, *cells]).encode())
    df = read_contact_csv(spark, str(tmp_path)).select("row_no", "email")
    partitions = df.rdd.glom().collect()
    assert sorted(row for partition in partitions for row in partition) == list(
        enumerate(cells, start=1)
    )
    assert max(map(len, partitions)) < len(cells) / 8


def test_export_part_order_is_independent_of_file_size(spark, tmp_path, any_ranges):
    (tmp_path / "_SUCCESS").touch()
    (tmp_path / "part-0.csv").write_text("email\nold\n")
    (tmp_path / "part-1.csv").write_text("email\nthe newer and longer value\n")
    rows = read_contact_csv(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [row.email for row in rows] == ["old", "the newer and longer value"]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("users[1]{a,b}*?.csv", 'phone,email\n1,"a\rb"\n2,c'),
        ("with space%20.csv", 'phone,email\r1,"a\rb"\r\r2,c\r'),
        ("header.csv", '\n\n\n"a\nlong\r\nname\nof a column",email\n1,"a\rb"\r2,c\r\n'),
    ],
)
def test_reads_unusual_filenames_headers_and_line_endings(
    spark, tmp_path, any_ranges, name, text
):
    (tmp_path / name).write_bytes(text.encode())
    rows = (
        read_contact_csv(spark, str(tmp_path / name))
        .select("row_no", "email")
        .collect()
    )
    assert sorted(rows) == [(1, "a\rb"), (2, "c")]


def test_only_records_crossing_range_boundaries_are_shuffled(
    spark, tmp_path, settings, capsys
):
    (tmp_path / "a.csv").write_text('email\n"a\n\n\n\n\n\n\n\nb"\nc\n')
    read_contact_csv(spark, str(tmp_path)).explain()
    assert "Exchange" not in capsys.readouterr().out
    settings({"spark.sql.files.maxPartitionBytes": "12"})
    read_contact_csv(spark, str(tmp_path)).explain()
    _, shuffle_subplan = capsys.readouterr().out.split("Exchange")
    assert "isnotnull(part_at" in shuffle_subplan


@pytest.mark.parametrize(
    ("files", "problem"),
    [
        (["\n"], "no header"),
        (['email\n"open\nb\n'], "never closes"),
        (["email\na\nb,c\n"], "more cells than the header at row 2"),
        (
            ['business,is_marketing\n"[\\"hh\\",\\"kdt\\"]",false\n'],
            "more cells than the header",
        ),
        (["email\n한\n"], "not UTF-8"),
        (["email,phone\na,1\n", "phone,email\n2,b\n"], "another header"),
    ],
)
@pytest.mark.parametrize("is_export", [False, True])
def test_malformed_source_raises(
    spark, tmp_path, any_ranges, files, problem, is_export
):
    if is_export:
        (tmp_path / "_SUCCESS").touch()
    for i, content in enumerate(files):
        (tmp_path / f"part-{i}.csv").write_text(content, encoding="cp949")
    with pytest.raises(Exception, match=problem):
        read_contact_csv(spark, str(tmp_path)).collect()


def test_file_hidden_from_spark_raises(spark, tmp_path):
    for name in ("a.csv", "_b.csv"):
        (tmp_path / name).write_text("email\na\n")
    with pytest.raises(UnreadableCsvError, match="_b.csv"):
        read_contact_csv(spark, str(tmp_path))


def test_null_in_order_column_raises(spark, tmp_path):
    write_contact_csv(
        spark.sql("VALUES (1, 'a'), (NULL, 'b') AS t(place, email)"), str(tmp_path)
    )
    with pytest.raises(Exception, match="integer in every row"):
        read_contact_csv(spark, str(tmp_path), order_column="place").collect()


@pytest.mark.parametrize("other", ["notes.txt", ".settings"])
def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, tmp_path, other
):
    write_contact_csv(spark.sql("SELECT 'old' AS email"), str(tmp_path))
    write_contact_csv(spark.sql("SELECT 'new' AS email"), str(tmp_path))
    assert read_contact_csv(spark, str(tmp_path)).select("email").collect() == [
        ("new",)
    ]
    (tmp_path / other).write_text("keep me")
    with pytest.raises(FileExistsError):
        write_contact_csv(spark.sql("SELECT 'newer' AS email"), str(tmp_path))
    assert (tmp_path / other).exists()


def test_build_object_uri():
    assert (
        build_object_uri("bucket", "/contacts/all.csv")
        == "s3a://bucket/contacts/all.csv"
    )


def test_parsing_random_files_matches_python_reference(spark):
    rng = random.Random(6)
    tokens = [*'""",,\n\n\r a', "\r\n", "email", "NA"]
    header_lines = [
        "",
        "email,phone\n",
        '\N{BYTE ORDER MARK}\r\n"phone",x,email,phone\r\n',
    ]
    files = {
        str(i): rng.choice(header_lines) + generate_random_text(rng, tokens, 12)
        for i in range(4000)
    }
    parsed = {key: parse_csv(content) for key, content in files.items()}
    files_df = spark.createDataFrame(files.items(), "file_key string, content string")
    headers = dict(parse_csv_files(files_df).select("file_key", "header").collect())
    assert headers == {key: value and value[0] for key, value in parsed.items()}
    records_df = (
        explode_csv_records(files_df).filter("row_no IS NOT NULL").drop("problem")
    )
    assert bag(records_df.collect()) == bag(build_expected_rows(parsed))


def test_unreadable_files_report_parse_errors(spark, tmp_path):
    expected_errors = {
        b"\r\n": "no header",
        b'email\n"open': "a quoted cell never closes",
        b'"email': "a quoted cell never closes",
        b"email\na,\nb": "a record has more cells than the header",
        b"email\n\xff": "not UTF-8",
        b"email": None,
    }
    for i, content in enumerate(expected_errors):
        (tmp_path / f"{i}.csv").write_bytes(content)
    parsed_files = (
        parse_csv_files(load_files(spark, str(tmp_path))).orderBy("file_key").collect()
    )
    assert [row.problem for row in parsed_files] == list(expected_errors.values())


def test_range_based_folder_read_matches_whole_file_read(spark, tmp_path, any_ranges):
    rng = random.Random(9)
    header_lines = [
        b"",
        b"email,phone\n",
        b'\xef\xbb\xbf\r"phone",x,email\r\n',
        b"email,\xff\n",
    ]
    (tmp_path / "more").mkdir()
    for i in range(40):
        text = generate_random_text(rng, [*'"",,\n\n\r a', "email"], 12)
        name_template = ["{}.csv", "a b+%41[{}].csv", "more/{}", "_{}.csv", "한{}.csv"][
            i % 5
        ]
        (tmp_path / name_template.format(i)).write_bytes(
            header_lines[i % 4] + text.encode()
        )
    expected = explode_csv_records(load_files(spark, str(tmp_path))).collect()
    assert len({row.file_key for row in expected}) == 40
    assert bag(read_csv_folder(spark, str(tmp_path)).collect()) == bag(expected)


def test_upload_files_are_read_into_one_table(spark, data_dir):
    expected = build_expected_rows(parse_upload_files(data_dir))
    assert bag(read_csv_files(spark, data_dir).collect()) == bag(expected)


def test_csv_header_audit(spark, data_dir):
    def build_expected_audit(header, records):
        columns = set(header)
        known_columns = set(PROFILE_COLUMNS)
        issues = (
            known_columns - columns,
            columns - known_columns,
            {name for name in columns if header.count(name) > 1},
        )
        has_identifier = bool(columns & {"email", "external_id"})
        return (
            True,
            len(records),
            has_identifier,
            *(",".join(sorted(names)) for names in issues),
        )

    expected = [
        (key, *(build_expected_audit(*parsed) if parsed else [False] + [None] * 5))
        for key, parsed in parse_upload_files(data_dir).items()
    ]
    assert bag(csv_header_audit(spark, data_dir).collect()) == bag(expected)
