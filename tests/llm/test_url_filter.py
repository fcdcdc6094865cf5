import random

import pyarrow as pa
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F

from cohortline.llm.queries import URL_RULES
from cohortline.llm.url_filter import build_rule_index, classify_urls
from tests.llm.corpora import count_rows, make_corpus_df
from tests.support import get_query_plan


def run_url_filter(spark, rules, pages, **options):
    rules_df = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).withColumn("key", F.lit(1))
    pages = make_corpus_df(spark, pages).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    return classify_urls(pages, build_rule_index(rules_df, **options))


def test_longest_match_applies_to_typical_and_edge_case_urls(spark):
    long_host = "a." * 100_000 + "example.com"
    long_path = "/en/" + "é/" * 100_000
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/es/#top",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        (
            "x://É.net/fr/http://a.com/",
            "É.net",
            "/fr/http://a.com/",
            "net/fr/",
            "block",
        ),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("file:///en/", "", "/en/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    cases_with_ids = [(page_id, *case) for page_id in (1, 1, None) for case in cases]
    result = run_url_filter(spark, list(URL_RULES), [row[:2] for row in cases_with_ids])
    assert count_rows(result) == count_rows(
        (page_id, *rest) for page_id, _, *rest in cases_with_ids
    )
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize(
    "options", [{}, {"shard_keys": 100}, {"digest_bits": 4, "shard_keys": 200}]
)
def test_random_rules_match_brute_force_with_sharding_and_hash_collisions(
    spark, options
):
    rng = random.Random(1)

    def random_host_and_path(max_length):
        host = ".".join(
            rng.choices(["a", "bb", "c", "dé"], k=rng.randint(1, max_length))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {
        random_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(250)
    }
    urls = [random_host_and_path(4) for _ in range(1500)]

    def brute_force_classify(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )

    pages = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)]
    result = run_url_filter(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], pages, **options
    )
    assert count_rows(result) == count_rows(
        (n, *url, *brute_force_classify(*url)) for n, url in enumerate(urls)
    )


def test_null_duplicate_and_conflicting_rules(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("org", "/x", None),
    ]
    result = run_url_filter(
        spark, 2 * rules, [(1, "http://a.org"), (2, "http://b.org/x")]
    )
    assert count_rows(result, "page_id", "rule", "verdict") == count_rows(
        [(1, "a.org", "block"), (2, None, "allow")]
    )


def test_empty_inputs(spark):
    assert count_rows(run_url_filter(spark, [], [(1, "http://a.org/")])) == count_rows(
        [(1, "a.org", "/", None, "allow")]
    )
    assert run_url_filter(spark, list(URL_RULES), []).count() == 0


def test_multibyte_prefix_matching_measures_length_in_characters(spark):
    rules = [("org", "/éé", "allow"), ("ab.org", "/", "block"), ("org", "/x", "block")]
    result = run_url_filter(
        spark,
        rules,
        [(1, "http://ab.org/ééé"), (2, "http://c.org/ééé"), (3, "http://.org./é")],
    )
    expected_rows = [
        (1, "ab.org/", "block"),
        (2, "org/éé", "allow"),
        (3, None, "allow"),
    ]
    assert count_rows(result, "page_id", "rule", "verdict") == count_rows(expected_rows)


def test_tasks_write_sorted_shards_that_support_zero_copy_reads(spark):
    rules = spark.range(50_000).selectExpr(
        "concat(id, '.org') AS host", "'/a' AS path", "'block' AS verdict"
    )
    index = build_rule_index(rules, shard_keys=5000)
    allocated_before = pa.total_allocated_bytes()
    assert len(index.shards) == 20 and all(
        name.startswith("part-") for name in index.shards
    )
    shards = [
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_all()
        for name in index.shards
    ]
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and sum(map(len, shards)) == 100_000
    )
    assert all(
        shard["digest"].to_pylist() == sorted(shard["digest"].to_pylist())
        for shard in shards
    )
    pages = spark.range(40_000, 60_000).selectExpr(
        "id AS page_id", "concat('http://www.', id, '.org/ab') AS url"
    )
    assert (
        classify_urls(pages, index)
        .filter("(verdict = 'block') = (page_id < 50000)")
        .count()
        == 20_000
    )
