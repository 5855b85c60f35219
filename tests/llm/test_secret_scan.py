"""All credentials here are made up for the tests."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from lodgelake.llm import queries
from lodgelake.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import documents


def found(text, *kinds):
    return [
        text[secret.value_start : secret.end]
        for secret in find_secrets(text)
        if secret.kind in kinds
    ]


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ('my_Api_Key" : "abcdefghijk=', ["abcdefghijk="]),
        ("token=abcdefghijk toKen=abcdefghijklm token=\nabcdefghijklm", []),
        ("token=token: abcdefghijklm", []),
        (
            "AKIA0123456789ABCD AKIA0123456789ABC akia0123456789ABCD",
            ["AKIA0123456789ABCD"],
        ),
        ("x0123456789abcdefx 0123456789abcde 0123456789ABCDEF", ["0123456789abcdef"]),
    ],
)
def test_patterns_match_leftmost_and_drop_short_matches(text, secrets):
    assert found(text, "assign", "access", "hex") == secrets


def test_assignment_span_covers_name_and_value():
    secret = find_secrets("my_token = 'abcdefghijklm'")[0]
    assert (secret.kind, secret.start, secret.value_start, secret.end) == (
        "assign",
        3,
        12,
        25,
    )


@pytest.mark.parametrize(
    "code",
    [
        'db_password = "Zq7!mPx9"',
        "const authToken: string = 'Zq7!mPx9';",
        'clientSecret := "Zq7!mPx9"',
        '{"user": "ann", "pwd": "Zq7!mPx9"}',
        "$config = ['passphrase' => 'Zq7!mPx9'];",
        'os.environ["SIGNING_KEY"] = "Zq7!mPx9"',
        "database:\n  host: db\n  pass: Zq7!mPx9  # rotated\n",
        "export DB_PASSWD=Zq7!mPx9",
        "run --password=Zq7!mPx9 --fast",
        '#define PRIVATE_KEY "Zq7!mPx9"',
        "<login><password>Zq7!mPx9</password></login>",
        '<add key="ApiKey" value="Zq7!mPx9"/>',
        "env:\n  - name: DB_PASSWORD\n    value: Zq7!mPx9\n",
        'client.setPassword("Zq7!mPx9");',
        'value = getenv("APP_SECRET", "Zq7!mPx9")',
        'connect(host="db", password="Zq7!mPx9")',
        'dsn = "Server=db;Password=Zq7!mPx9;Port=1"',
        'secret = """Zq7!mPx9"""',
        'a = "Zq7!mPx9"\nb = a\nself.token = b',
        'a = "harmless"\na = "Zq7!mPx9"\nlogin(password=a)\na = "harmless"',
        'X=Zq7!mPx9\nSECRET="${X}"',
        "$x = 'Zq7!mPx9'; $password = $x;",
        'user, password = "ann-2024-x", "Zq7!mPx9"',
        'password, user := "Zq7!mPx9", "ann-2024-x"',
        'login(\n    user, password="Zq7!mPx9", port=1)',
        'char password[32] = "Zq7!mPx9";',
        'api_key =\n    "Zq7!mPx9"',
        "run --password Zq7!mPx9 --user ann-2024-x",
        "Authorization: Bearer Zq7!mPx9",
        "DATABASE_URL=postgres://ann:Zq7!mPx9@db:5432/shop",
        'x = "Zq7!mPx9"\nurl = f"amqp://ann:{x}@queue"',
        'password = os.getenv("DB_PASSWORD", "Zq7!mPx9")',
        'password = os.environ.get("DB_PASSWORD") or "Zq7!mPx9"',
        'secret = bytes("Zq7!mPx9", "utf-8")',
        'func open() { password = Fallback2 }\nconst Fallback2 = "Zq7!mPx9"',
    ],
)
def test_detects_literal_assigned_to_sensitive_name_across_syntaxes(code):
    assert found(code, "literal") == ["Zq7!mPx9"]


def test_detects_all_list_values_and_multiline_blocks():
    assert found('tokens = [\n  "Zq7!mPx9",\n  "Yk2!nRw8",\n]', "literal") == [
        "Zq7!mPx9",
        "Yk2!nRw8",
    ]
    assert found(
        "private_key: |\n  Zq7mPx9\n  Yk2nRw8\nuser: ann-2024-x", "literal"
    ) == ["Zq7mPx9\n  Yk2nRw8"]


def test_detects_all_concatenated_parts_and_reports_assignment_target():
    code = 'head = "Zq7"\nother = "abc"\ntail = "mP"\ntail += "x9"\napi_key = head + "!k" + tail'
    assert found(code, "literal") == ["Zq7", "mP", "x9", "!k"]
    assert {secret.target for secret in find_secrets(code)} == {"api_key"}


@pytest.mark.parametrize(
    "code",
    [
        'greeting = "Zq7!mPx9"',
        'password_file = "/etc/app/pw1"',
        'tokenizer = "byte_bpe_50k"',
        'password = ""',
        'password = "changeme"',
        'password = "${DB_PASSWORD}"',
        'password = "<your password here>"',
        "password = read_password(prompt)",
        "password = args.password",
        'if password == "Zq7!mPx9":',
        'key = "customer_name"',
        "Her secret: nobody knew.",
        'password = os.environ["DB_PASSWORD"]',
        'password = get_password("database")',
        'token = System.getenv("SERVICE_TOKEN_2");',
        "run --password --verbose2=1",
        "https://example.org:8443/ann@home",
        "postgres://ann:${DB_PASSWORD}@db/shop",
    ],
)
def test_ignores_non_secret_assignments(code):
    assert found(code, "literal") == []


@pytest.mark.parametrize(
    "piece",
    [
        'token += "x1"\n',
        "a = a + a\n",
        "a=",
        '"',
        'a="',
        "a" * 9,
        "<a>",
        'a = "b" + ',
        "a:",
    ]
    + ["a, ", " a: |\n", 'a = ["b", ', "://a:", "--a ", "a = get(b, "],
)
def test_detects_secret_at_end_of_long_repetitive_text(piece):
    assert found(piece * 30_000 + ';\n\npwd = "Zq7!mPx9"', "literal")[-1] == "Zq7!mPx9"


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = '😀 token = "0123456789abcdef" and pwd="Zq7!mPx9"'
    docs_df = documents(spark, [None, "", (None, text), (None, text)]).withColumn(
        "secrets", lit("old")
    )
    assert [len(row.secrets) for row in scan_secrets(docs_df).collect()] == [0, 0, 4, 4]
    redacted_text = '😀 token = "[SECRET]" and pwd="[SECRET]"'
    assert [row.redacted for row in redact_secrets(docs_df).collect()] == [
        "",
        "",
        redacted_text,
        redacted_text,
    ]
    assert scan_secrets(docs_df.limit(0)).isEmpty()


def test_report_uses_code_point_offsets_and_sorts_by_start_then_kind(spark, tmp_path):
    documents(spark, ['😀 token="0123456789abcdef"', None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "assign:2:25,hex:9:25"
    assert sorted(queries.document_secrets(spark, str(tmp_path)).collect()) == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},literal:9:25",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
