"""Small test tables covering edge cases. All personal data and malformed text are synthetic."""

import csv
import io
import random
import unicodedata
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilecast.session import run_concurrently
from profilecast.sources.schemas import PROFILE_COLUMNS, SCHEMAS

TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "None",
        " NA",
        "AI",
        "AI 2",
        "a,b",
        'say "hi"',
        "back\\slash",
        "#1",
    ),
    *("two\nlines", "cr\r\nlf", "\ttab", "🙂", "～", "한글", "{}", ',"lists":0'),
]
TIMES = [
    None,
    datetime(1970, 1, 1),
    datetime(1988, 7, 1, 12),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 11, 30, 0, 999999),
    datetime(2025, 9, 1),
    datetime(2025, 9, 30, 23, 59, 59),
    datetime(2025, 10, 1),
    datetime(2025, 10, 1, 0, 0, 0, 1),
    datetime(2025, 10, 30, 8),
]
START_TIMES = [
    None,
    *(datetime(2025, 9, 1) + timedelta(hours=h) for h in (0, 9, 24, 240, 1344, 1368)),
]
END_TIMES = [
    None,
    *(
        datetime(2025, 10, 28) + timedelta(hours=h)
        for h in (-2000, -1110, -1, 0, 9, 900)
    ),
]
STATUSES = [
    *(
        None,
        "최종합류",
        "최종합류",
        "최종합류",
        "최종합류 D1",
        "최종합류 d1",
        "취업완료",
        "취업현황제출",
    ),
    *("탈락", "", "취업준비중", unicodedata.normalize("NFD", "최종합류")),
]
PROPERTIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        '[{"KEY":"x"}]',
        '{"KEY":"sc"}',
        '{"KEY":"kdt"}',
        '{"KEY":""}',
    ),
    *('{"KEY":7}', '{"KEY":null}', '{"KEY":true}', '{"KEY":"null"}', '{"KEY":[1,"a"]}'),
    *(
        '{"a":{"KEY":"x"}}',
        '{"a":{"KEY":"x"},"KEY":"hh"}',
        ' { "KEY" : "h\\"h" }\n',
        '{"KEY":"🙂"}',
    ),
    *(
        '{"KEY":"zz"',
        '{"KEY":"zz"} x',
        '{"KEY":"zz"}]',
        '{"KEY":"zz",}',
        "{'KEY':'zz'}",
    ),
    *(
        '{"KEY":"zz","n":01}',
        '{"KEY":"z\tz"}',
        '{"KEY":"zz","n":NaN}',
        '{"KEY":"zz"},{}',
    ),
    *(
        '{"KEY":"hh","KEY":2}',
        '{"":-1.5e3,"a.b":"7","\\u0061":false,"path":"/kdt/courses/1"}',
    ),
]
LISTS = [
    *(
        None,
        "[]",
        "[ ]",
        "[",
        '["a","b"]',
        '["a", "🙂"] ',
        "[1,null,true]",
        "[a, b]",
        "['a,b']",
    ),
    *(
        '["a",]',
        '["a"]}',
        '["a"],0]',
        "[NaN]",
        '[{"b":1,"a":[]}]',
        '["\\ud55c\\/\\n"]',
        "kdt",
    ),
    *(
        ' ["a"]',
        "{}",
        "nan",
        "[\N{IDEOGRAPHIC SPACE}a ,' b ']",
        '[{"email":"x"},{"email":"y"}]',
    ),
]
FLAGS = [
    None,
    "true",
    "false",
    " False ",
    "f",
    "N",
    "no",
    "0",
    "0.0",
    "-0",
    "2",
    "동의",
    "NULL",
    " ",
]
PHONES = [
    None,
    "",
    "01000000001",
    "821000000001",
    "010-0000-0001",
    "+1",
    "+12",
    "+12\n",
    "+1４２",
]


def on_every_dataset(check):
    """Wrap ``check(spark, data_dir)`` in a test that runs it on all three datasets concurrently."""

    def test(spark, sample_dir, awkward_dir, empty_dir):
        data_dirs = sample_dir, awkward_dir, empty_dir
        run_concurrently(
            spark, [partial(check, spark, data_dir) for data_dir in data_dirs]
        )

    return test


def write_rows(path, table, rows):
    """Write an input table to Parquet. Rows are dicts or tuples of leading column values."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(data_dir, rows_by_table):
    """Write every input table under ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(f"{data_dir}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def generate_edge_case_rows(seed):
    """Generate edge-case rows by table, skewed so one user has about a third of each source."""
    rng = random.Random(seed)
    choice = rng.choice
    account_ids = [f"u{i}" for i in range(40)] + ["", " u1", "NA"]
    emails = [
        None,
        "",
        " ",
        "no-at",
        *(f"{p}{i}@example.com" for i in range(9) for p in "pP"),
    ]

    def make_user_id():
        return (
            "u0"
            if rng.random() < 1 / 3
            else choice([*account_ids, None, "U1", "stranger"])
        )

    def randomly_nullify(struct):
        return struct if rng.random() < 0.95 else None

    def make_email():
        return (
            "none@example.com"
            if rng.random() < 0.3
            else choice([*emails, "\tp1@example.com "])
        )

    def make_event(property_key):
        prefix = choice(["", "", "", "scc_", "nbc_", "hh_", "b2b_"])
        event_name = choice(
            [f"{prefix}signup_completed", "main_signup_join_completed", "viewed", None]
        )
        properties = choice(PROPERTIES)
        properties = properties and properties.replace("KEY", property_key)
        return (
            rng.randrange(60),
            make_user_id(),
            event_name,
            properties,
            choice(TIMES),
            choice(TIMES[1:]),
        )

    def make_account(account_id):
        phone = choice([*PHONES, *(f"010000000{i}" for i in range(10, 30))])
        birth_fields = choice([None, "", "1990"]), choice([None, "0105", "1"])
        contact_fields = (
            choice([None, "", "+82", "+82", "+82", "82", "+1"]),
            phone,
            make_email(),
        )
        consent = choice([True, True, False, None])
        is_test = choice([True, False, False, None, None])
        timestamps = choice(TIMES), choice(TIMES), choice(TIMES)
        return (
            account_id,
            choice(TEXTS),
            *birth_fields,
            *contact_fields,
            consent,
            *timestamps,
            is_test,
        )

    def make_application():
        return f"a{rng.randrange(150)}", randomly_nullify(
            {"onlineUserId": make_user_id()}
        )

    def make_kdt_application():
        funnel = randomly_nullify(
            {
                "title": choice(TEXTS),
                "context": randomly_nullify({"title": choice(STATUSES)}),
            }
        )
        start = randomly_nullify({"startDate": choice(START_TIMES)})
        return (
            *make_application(),
            start,
            funnel,
            choice([*TEXTS, None, None]),
            choice(TIMES),
        )

    def make_hh_application():
        return *make_application(), choice([None, *"0123456789z"]), choice(TIMES)

    def make_kdt_enrolment():
        return (
            make_user_id(),
            choice(START_TIMES),
            choice(END_TIMES),
            choice(STATUSES),
            choice(FLAGS),
        )

    def make_hh_enrolment():
        status = choice(["결제완료", "결제완료", "결제 완료", None])
        return (
            make_user_id(),
            choice(TEXTS[:8]),
            choice(["1", None]),
            choice(START_TIMES),
            choice(END_TIMES),
            status,
        )

    def make_contact():
        fields = {name: choice(TEXTS) for name in PROFILE_COLUMNS}
        fields |= {name: choice(LISTS) for name in fields if name.endswith("_business")}
        fields |= {
            name: choice(FLAGS) for name in fields if name.startswith(("is_", "has_"))
        }
        external_id = choice(
            [make_user_id(), None, "\N{NO-BREAK SPACE}u2\x1f", f"0{rng.randrange(300)}"]
        )
        email_address = choice(
            [make_email(), None, f"c{rng.randrange(200)}@example.com"]
        )
        return fields | {
            "external_id": external_id,
            "email": email_address,
            "phone": choice(PHONES),
        }

    def make_contacts_csv(n_rows):
        header = [
            *rng.sample(PROFILE_COLUMNS, 14),
            *rng.sample(["Email", "", "phone"], 2),
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=choice(["\n", "\r\n"]))
        writer.writerows(
            [header, *(map(make_contact().get, header) for _ in range(n_rows))]
        )
        return choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()

    def make_rows_with_duplicates(n, row_factory):
        rows = [row_factory() for _ in range(n)]
        return rows + rng.sample(rows, n // 10)

    files = [
        *map(make_contacts_csv, (0, 3, 20, 800)),
        "",
        "\n\n",
        'email\n"open',
        "email\na,b\nc",
    ]
    return {
        "events_a": make_rows_with_duplicates(300, lambda: make_event("brand")),
        "events_b": make_rows_with_duplicates(300, lambda: make_event("business")),
        "users": [make_account(account_id) for account_id in account_ids],
        "kdt_applicants": make_rows_with_duplicates(250, make_kdt_application),
        "kdt_mart": make_rows_with_duplicates(250, make_kdt_enrolment),
        "hh_applicants": make_rows_with_duplicates(90, make_hh_application),
        "hh_mart": make_rows_with_duplicates(120, make_hh_enrolment),
        "hh_funnels": list(zip("0123456789", [*TEXTS[:2], *TEXTS[8:]])),
        "card_status": make_rows_with_duplicates(
            50,
            lambda: (make_user_id(), choice(["has_card", "HAS_CARD", "no_card", None])),
        ),
        "override_users": [
            (user_id,) for user_id in ("u0", "u1", "u1", "u2", "u3", "u4", "stranger")
        ],
        "upload_rows": [
            {"row_no": row_no * abs(row_no) ** 4, **make_contact()}
            for row_no in rng.sample(range(-500, 1500), 800)
        ],
        "upload_files": [
            (f"f{i}.csv", TIMES[-1], content) for i, content in enumerate(files)
        ],
        "upload_object": [
            (i, files[3][i : i + 997]) for i in range(0, len(files[3]), 997)
        ][::-1],
    }
