import hashlib
import re

from caseflow.llm import queries, secrets

# Credentials below are made up for these tests.
KEY = "AKIA" + "Q7" * 8


def plain_spans(text):
    """The fixed formats by their plain patterns over the whole text, failing matches dropped afterwards."""
    found = []
    for order, (kind, pattern, least, group) in enumerate((
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
            ("access", r"AKIA[A-Z0-9]+", 18, 0), ("hex", r"[0-9a-f]+", 16, 0))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def test_fixed_formats_match_plain_patterns(spark, odd):
    want = {r["doc_id"]: plain_spans(r["text"] or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in queries.document_secrets(spark, odd).collect()}
    assert got.keys() == want.keys() and any(want.values())
    for doc, spans in want.items():
        assert got[doc]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert got[doc]["n_hex"] == sum(s.startswith("hex") for s in spans)


def test_odd_lines_match_plain_patterns():
    for text in ("password: secret: abcdefghijklmnop", "pass\ntoken = 'a.b-c_d/e+f=gh'\r\nAPI_KEY:=x", f"é{KEY}AKIA {KEY[:17]} {KEY[:18]}",
                 "TOKEN=abcdefghijkl=token=abcdefghijkl", "a" * 15 + " " + "a" * 16, "ſecret=abcdefghijklmnop", "secret\n=abcdefghijklmnop", "=" * 50 + ":"):
        got = [f"{k}:{a}:{b}" for k, a, b, *_ in secrets.scan(text, 0.7) if k != "literal"]
        assert got == plain_spans(text), text


def test_constants_carry_literals_to_sensitive_names():
    text = 'seed = "qW8#kd92!mZx"\nport = 8080\ndbPassword = seed\ncolour = "qW8#kd92!mZy"\n'
    (span,) = [s for s in secrets.scan(text, 0.7) if s[0] == "literal"]
    assert text[span[1] : span[2]] == "qW8#kd92!mZx" and span[3] == "dbPassword"
    assert not secrets.scan("password = changeme_now\nsecret = ${VAULT}\ntoken = aaaaaaaaaa", 2.0)[1:]


def literals(text):
    return [text[a:b] for kind, a, b, *_ in secrets.scan(text, 0.7) if kind == "literal"]


def test_declarations_escapes_and_joined_strings():
    value = "qW8#kd92!mZx"
    for text in (f'password: str = "{value}"', f"const authToken: string = '{value}';", f'String dbPassword = "{value}";', f'secret = """{value}"""',
                 f'{{"password": "{value}"}}', f"password := b'{value}'", "api_key=qW8kd92mZx0", 'port: int = 80\npassword = r"' + value + '"'):
        assert literals(text) == [value if value in text else "qW8kd92mZx0"], text
    assert literals(r'password = "qW8\"kd92!mZx" # x') == [r'qW8\"kd92!mZx']
    assert literals('password = "qW8#k" + "d92!mZx"') == ['qW8#k" + "d92!mZx']


def test_code_is_no_literal():
    for value in ("config.a_long_name", "get_password_from_vault()", "settings.vault.key1", "environ['PASSWORD_2']", "other_name_here"):
        assert literals(f"password = {value}") == [], value
    assert literals('password == "qW8#kd92!mZx"') == []


def test_odd_rows(texts):
    got = secrets.find_secrets(texts([(1, None), (2, ""), (None, f"x {KEY}"), (3, "a:" * 200_000)]))
    assert {r["doc_id"]: len(r["spans"]) for r in got.collect()} == {1: 0, 2: 0, None: 1, 3: 0}
    assert secrets.find_secrets(texts([])).count() == 0
