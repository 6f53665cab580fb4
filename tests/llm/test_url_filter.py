import random
import re

import pyarrow as pa
import pytest

from tests import made_up
from tests.llm import corpus, plainly
from tests.support import assert_same_rows
from tipsmith.llm import queries, url_filter
from tipsmith.llm.url_filter import OUTPUT_COLUMNS, build_index, filter_urls
from tipsmith.sources.inputs import create_local_df

FILTER_ENTRY_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs, some deliberately malformed.
URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "http://EXAMPLE.Net/en/1?x=/de/",
    "http://example.net/EN/1",
    "http://example.net",
    "http://example.net?a/en/",
    "http://badexample.net/en/",
    "http://a.b.example.com/de/#x",
    "http://example.com:80/de/",
    "x://É.org/fr/\n://net/",
    "http://.net/",
    "http://" + "a." * 20_000 + "net/" + "b" * 50_000,
    "http://example.net/en/1",
    "http://example.net/en/1",
]


def compute_expected_verdict(url, entries):
    parts = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = parts[1].translate(plainly.ASCII_LOWERCASE_TABLE)
    path = parts[2]
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in entries
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def make_urls_df(spark, urls):
    return corpus.make_docs_df(spark, enumerate(urls)).withColumnRenamed("text", "url")


@pytest.mark.parametrize("shipped", [True, False])
def test_edge_case_urls(spark, monkeypatch, shipped):
    monkeypatch.setattr(url_filter, "MAX_SHIPPED_BYTES", 1000 if shipped else 100)
    invalid = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    index = build_index(
        create_local_df(spark, [*queries.URL_RULES, *invalid], FILTER_ENTRY_SCHEMA)
    )
    assert bool(index.files) == shipped
    result_df = filter_urls(make_urls_df(spark, URLS), [index])
    assert_same_rows(
        result_df.select("doc_id", "host", "path", "rule", "verdict").collect(),
        [
            (i, *compute_expected_verdict(url, queries.URL_RULES))
            for i, url in enumerate(URLS)
        ],
    )
    corpus.assert_extra_columns_preserved(result_df, OUTPUT_COLUMNS)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_handles_many_shards_and_hash_collisions(spark, digest_bits):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices("abcd", k=rng.randint(2, 4)))

    def random_path():
        return "".join(f"/{part}" for part in rng.choices("xy", k=rng.randint(0, 2)))

    entries = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [f"https://{random_host()}{random_path()}" for _ in range(500)]
    index = build_index(
        create_local_df(spark, entries, FILTER_ENTRY_SCHEMA), 25, digest_bits
    )
    result_df = filter_urls(make_urls_df(spark, urls), [index])
    result_df = result_df.select("doc_id", "host", "path", "rule", "verdict")
    assert_same_rows(
        result_df.collect(),
        [(i, *compute_expected_verdict(url, entries)) for i, url in enumerate(urls)],
    )


def test_url_verdicts_blocks_spam_hosts_when_no_rule_matches(spark, larger_dir):
    expected = []
    for page_id, url in corpus.read_fixture_rows(
        larger_dir, "pages", ["page_id", "url"]
    ):
        host, path, rule, verdict = compute_expected_verdict(url, queries.URL_RULES)
        is_spam = rule is None and bool(
            set(re.split("[^a-z]+", host)) & set(queries.SPAM_WORDS)
        )
        expected.append(
            (page_id, host, path, rule, "block" if is_spam else verdict, is_spam)
        )
    actual = queries.url_verdicts(spark, larger_dir).collect()
    assert_same_rows(
        [(*row[:5], row.blocked_host is not None) for row in actual], expected
    )
    assert any(row[-1] for row in expected)


def test_blocks_each_spam_host_category_and_allows_lookalikes(spark, tmp_path):
    # Synthetic hostnames.
    blocked = [
        "free-bets",
        "best.casinos",
        "m.ads-track",
        "trackers1",
        "www.spam-farm",
        "a-pill",
    ]
    allowed = ["alphabet", "roads", "better-pillows", "race-track"]
    urls = [f"https://{name}.example.com/en/" for name in blocked + allowed]
    table = pa.table({"page_id": range(len(urls)), "url": urls})
    result_df = queries.url_verdicts(
        spark, made_up.write_tables(tmp_path, {"pages": table})
    )
    verdicts = [row.verdict for row in result_df.orderBy("page_id").collect()]
    assert verdicts == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_handles_empty_index_and_empty_input(spark):
    index = build_index(create_local_df(spark, [], FILTER_ENTRY_SCHEMA))
    assert (
        filter_urls(make_urls_df(spark, URLS[4:5]), [index], "block").first().verdict
        == "block"
    )
    assert filter_urls(make_urls_df(spark, []), [index]).collect() == []
