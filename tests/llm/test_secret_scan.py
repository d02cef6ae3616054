"""Test secret scanning on held-out findings. All credentials are randomly generated test data."""

import re
import time
from random import Random
from string import ascii_letters, digits

import pytest

from tallyguard.llm.queries import read_table
from tallyguard.llm.secret_candidates import FEATURES, find_candidates, features
from tallyguard.llm.secret_examples import generate_synthetic_findings
from tallyguard.llm.secret_scan import REDACTION_PLACEHOLDER, scan_secrets, train_filter
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    get_sample_folder,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def starter(spark):
    return train_filter(generate_synthetic_findings(spark))


def random_string(length, alphabet=ascii_letters + digits):
    return "".join(Random(length).choices(alphabet, k=length))


def test_accuracy_on_held_out_findings(spark, starter):
    findings = generate_synthetic_findings(spark, 2000, seed=1).collect()
    is_correct = [
        (starter.probability(features(*row[:4])) >= 0.5) == row.is_secret
        for row in findings
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
    assert len(features("value", "", "", "")) == len(FEATURES)


def test_redacts_secrets_and_preserves_non_secret_candidates(spark, starter):
    hex_string = random_string(40, "0123456789abcdef")
    pem = "-----{0} RSA PRIVATE KEY-----"
    pgp = "-----{0} PGP PRIVATE KEY BLOCK-----"
    secrets = {
        '\U0001f600 auth_token = "%s" and so on': hex_string,
        "pasted %s by mistake": "ghp_" + random_string(36),
        "mysql://root:%s@db.test/app": random_string(16),
        "{'apiKey': '%s'}": random_string(32),
        "the file:\n%s\nends": "\n".join(
            [pem.format("BEGIN"), random_string(640), pem.format("END")]
        ),
        "exported:\n%s": "\n".join(
            [pgp.format("BEGIN"), random_string(900), pgp.format("END")]
        ),
        'password      = "%s"': random_string(14),
        "secret:\t%s": random_string(15),
        'settings["db_password"] = "%s"': f"{random_string(6)},{random_string(5)};{random_string(4)}",
        "redis://:%s@cache.test:6379": random_string(17),
        "https://api.test/items?token=%s&page=2": random_string(18),
        "auth_url = https://ci:%s@login.test/v2": random_string(21),
        "connect(password=%s)": random_string(13),
        "backup --db-password %s --quiet": random_string(12),
        "<server><password>%s</password></server>": random_string(19),
    }
    non_secrets = [
        f"fixed in commit {hex_string} last week",
        f"sha256: {random_string(64, '0123456789abcdef')}",
        'password = "your_password_here"',
        "api_key: ${SERVICE_API_KEY}",
        "token = request.get_access_token()",
        "token = load_token(self.config)",
        "key_path: /etc/ssl/id_rsa.pem",
        "token_expiry: 2024-03-01T10:00:00Z",
        "auth_version = 24.3.1-beta2",
        "<password>${env.SERVER_PASSWORD}</password>",
        "<key>ApplicationName</key>",
        'secret = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "see AbstractConnectionFactoryProvider in src/main/java/server/handlers",
        "Donaudampfschifffahrtsgesellschaft",
        "a" * 300_000,
    ]
    redacted = {
        template % secret: template % REDACTION_PLACEHOLDER
        for template, secret in secrets.items()
    }
    rows = with_edge_case_rows([*redacted, *non_secrets])
    docs_df = to_dataframe(spark, "documents", rows, "secrets", "redacted")
    scanned_df = scan_secrets(docs_df, starter, path="source")
    expected = [(doc_id, redacted.get(text, text)) for doc_id, text in rows]
    assert_rows_equal(scanned_df.select("doc_id", "redacted"), expected)
    assert all(
        row.n_candidates for row in scanned_df.collect() if row.text in non_secrets
    )


def test_classifies_short_values_and_quoted_phrases_as_single_candidates(
    spark, starter
):
    # These passwords and tokens are synthetic test data.
    secrets = [
        ('password = "%s"', "xK9#p2q"),
        ("DB_PASSWORD=%s", "q7#Zp"),
        ('passphrase = "%s"', "blue horse battery 77"),
        ('passphrase = "%s" and so on', "Tr0ub4dor horse staple"),
        ("backup --password '%s' --quiet", "green zebra lantern 12"),
        ("<password>%s</password>", "purple walrus teapot 9"),
        ('password = "%s"', r"xK9p2qLm\"w7Zt"),
        (
            'token_help = "Please do not use %s if it is expired"',
            "ghp_" + random_string(36),
        ),
        ('auth_help = "You must use password=%s if it is required"', random_string(14)),
    ]
    non_secrets = [
        'password_prompt = "Please enter your password"',
        'token_error: "The token has expired"',
        'password: "{{ vault_password }}"',
        "use_auth = true",
        "password = None",
        "token_ttl: 3600",
        'sort_key = "name"',
    ]
    redacted = {
        template % secret: template % REDACTION_PLACEHOLDER
        for template, secret in secrets
    }
    rows = list(enumerate([*redacted, *non_secrets]))
    scanned_rows = scan_secrets(
        to_dataframe(spark, "documents", rows), starter
    ).collect()
    assert {row.text: row.redacted for row in scanned_rows} == redacted | dict(
        zip(non_secrets, non_secrets)
    )
    assert all(row.n_candidates for row in scanned_rows)


@pytest.mark.parametrize(
    "text",
    [
        "keyboard = Mechanical2000",
        "AUTHOR: J.R.Montgomery",
        "auth_url = https://login.test/v2.0",
        "backup --ask-password --skip-checks",
    ],
)
def test_partial_keyword_matches_urls_and_cli_flags_are_not_candidates(text):
    assert not list(find_candidates(text))


@pytest.mark.parametrize(
    "piece", ["-", "key", "key ", 'key="', "key=(", "<key>", "://:", "&a"]
)
def test_scans_repeated_partial_matches_in_linear_time(piece):
    start_time = time.process_time()
    list(find_candidates(piece * 100_000 + "</"))
    assert time.process_time() - start_time < 2


def test_filter_learns_safe_paths_from_custom_findings(spark):
    labels_by_path = {"deploy/.env": True, "tests/fixtures.py": False}
    rows = [
        (random_string(20 + i), "key=", None, *item)
        for i in range(40)
        for item in labels_by_path.items()
    ]
    rows += [(None, "", "", "", True), ("unjudged", "", "", None, None)]
    schema = "value string, before string, after string, path string, is_secret boolean"
    model = train_filter(spark.createDataFrame(rows, schema))
    docs_df = to_dataframe(
        spark,
        "documents",
        [(1, f"key={random_string(70)}", None, path) for path in labels_by_path],
    )
    result_df = scan_secrets(docs_df, model, path="source").selectExpr(
        "source", "size(secrets) = 1"
    )
    assert dict(result_df.collect()) == labels_by_path


def test_untrained_filter_treats_every_candidate_as_secret(spark):
    untrained_model = train_filter(generate_synthetic_findings(spark, 2).limit(0))
    assert untrained_model.probability(features("placeholder", "", "", "")) == 1


def test_redacts_only_tokens_in_sample_documents(spark, starter):
    rows = scan_secrets(
        read_table(spark, get_sample_folder("sf0.1"), "documents"), starter
    ).collect()
    assert any(row.secrets for row in rows)
    for row in rows:
        assert row.redacted == re.sub(
            r'(?i)(?<=token = ")\w+', REDACTION_PLACEHOLDER, row.text
        )
