"""Test trie-based and join-based URL matching against a linear scan of all rules."""

import random

from scorewire.llm.url_filter import classify_urls
from tests.compare import assert_rows
from tests.llm.corpus import create_df_with_conflicting_columns, create_df

RULES_SCHEMA = "host string, path string, verdict string"


def get_url_verdicts(spark, urls: list, rules: list, **options):
    pages_df = create_df_with_conflicting_columns(
        spark, [(url,) for url in urls], "url string"
    )
    verdicts_df = classify_urls(
        pages_df, create_df(spark, rules, RULES_SCHEMA), **options
    )
    return verdicts_df.select("url", "host", "path", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark, either_scale):
    rng = random.Random(0)

    def generate_host_and_path(n_labels: int, path_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=path_length))
        return (
            ".".join(rng.choices(["a", "b", "ab", "c"], k=n_labels)),
            path[:path_length],
        )

    rules = [
        (
            *generate_host_and_path(rng.randint(1, 3), rng.randrange(5)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    expected = []
    for _ in range(1500):
        host, path = generate_host_and_path(rng.randint(1, 4), rng.randrange(7))
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    assert_rows(get_url_verdicts(spark, [row[0] for row in expected], rules), expected)


def test_handles_edge_case_urls_and_rules(spark, either_scale):
    rules = [("Test", "/", "allow")] * 2 + [("ok", None, "allow")]
    rules += [("x", "/", None), (None, "", "allow")]
    long_path = "/" + "a/" * 100_000
    expected = [
        (None, "", "", None, "block"),
        ("", "", "", None, "block"),
        ("a.test/x", "", "", None, "block"),
        ("http://a.test", "a.test", "", None, "block"),
        ("http://a.test?q=/x", "a.test", "", None, "block"),
        ("http://attest/", "attest", "/", None, "block"),
        ("http://a.test:80/", "a.test:80", "/", None, "block"),
        ("http://x/", "x", "/", None, "block"),
        ("http://ok#/", "ok", "", "ok", "allow"),
        ("http://ok#/", "ok", "", "ok", "allow"),
        ("://É.TEST/A\n/://b?c", "É.test", "/A\n/://b", "test/", "allow"),
        (f"http://test{long_path}", "test", long_path, "test/", "allow"),
    ]
    assert_rows(
        get_url_verdicts(spark, [row[0] for row in expected], rules, default="block"),
        expected,
    )


def test_bare_hosts_option_prevents_blocklist_bypass(spark):
    urls = ["http://bad.test:8080/", "http://good.test@bad.test./", "http://bad.test/"]
    verdicts_df = get_url_verdicts(
        spark, urls, [("bad.test", "", "block")], bare_hosts=True
    )
    assert_rows(
        verdicts_df, [(url, "bad.test", "/", "bad.test", "block") for url in urls]
    )


def test_handles_empty_tables(spark):
    assert_rows(
        get_url_verdicts(spark, ["http://a/"], []),
        [("http://a/", "a", "/", None, "allow")],
    )
    assert get_url_verdicts(spark, [], [("a", "/", "block")]).isEmpty()
