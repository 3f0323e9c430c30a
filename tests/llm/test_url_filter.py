import random
import re
from collections import Counter

from pyspark.sql import functions as F

from embergrid.llm import queries
from embergrid.llm.prefix_sweep import with_matching_prefixes
from embergrid.llm.url_filter import RULE_SCHEMA, apply_url_rules
from embergrid.session import settings
from tests.llm.texts import (
    lower_ascii,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http:///en/",
        "http://net",
        "http://net/",
        "x://a.net?/en/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/a?b#c",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://É.org/fr/",
    ),
    *(
        "http://notexample.net/en/",
        "http://example.net.evil.test/en/",
        "http://example.net:80/",
        "http://a.net./",
    ),
    *(
        "http://a.test/go?to=http://b.net/",
        "http://.net/\n/",
        "http://a..example.com/de/\U0010ffff",
    ),
    f"http://{'a.' * 20_000}example.com/de/{'x' * 500_000}",
]


def brute_force_verdict(page_id, url, rules, default="allow"):
    _, separator, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if separator
        and f".{host}".endswith(f".{domain}")
        and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return page_id, host, path, rule, verdict


def test_edge_case_urls_with_standard_rules(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, "http://a.net/"),
        (None, "http://a.net/"),
        (0, "http://a.org/fr/"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, PAGES_SCHEMA), "host", "row", "key", "verdict", "section"
    )
    actual = collect_rows(
        apply_url_rules(pages_df, make_df(spark, queries.URL_RULES, RULE_SCHEMA))
    )
    assert Counter(actual) == Counter(
        brute_force_verdict(*page, queries.URL_RULES) for page in pages
    )


def test_many_nested_and_tied_rules_match_brute_force(spark):
    rng = random.Random(7)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path():
        return (
            "/" + "".join(rng.choices("ab/", k=rng.randrange(4)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(2000)
    ]
    rules += [
        (("allow", "block")[depth % 2], "deep.test", "/x" * depth)
        for depth in range(150)
    ]
    urls = [f"https://{random_host()}{random_path()}" for _ in range(1000)] + [
        f"http://deep.test{'/x' * n}" for n in range(160)
    ]
    verdicts_df = apply_url_rules(
        make_df(spark, enumerate(urls), PAGES_SCHEMA),
        make_df(spark, rules, RULE_SCHEMA),
        "block",
    )
    assert sorted(collect_rows(verdicts_df)) == [
        brute_force_verdict(*page, rules, "block") for page in enumerate(urls)
    ]


def test_edge_case_rules_and_empty_inputs(spark):
    pages_df = make_df(
        spark,
        [(1, "http://a.test"), (2, "nothing"), (3, "http://b.example/")],
        PAGES_SCHEMA,
    )
    rules = [
        ("block", "TEST", None),
        ("block", None, "/"),
        ("block", "", ""),
        (None, "example", "/"),
    ]
    rules_df = make_df(spark, rules, RULE_SCHEMA)
    assert [
        row[3:] for row in sorted(collect_rows(apply_url_rules(pages_df, rules_df)))
    ] == [("test", "block"), *[(None, "allow")] * 2]
    assert {
        row[3:] for row in collect_rows(apply_url_rules(pages_df, rules_df.limit(0)))
    } == {(None, "allow")}
    assert collect_rows(apply_url_rules(pages_df.limit(0), rules_df.limit(0))) == []


def test_skewed_key_is_spread_across_partitions_without_a_join(spark):
    skewed_df = spark.range(20_000).select(
        F.col("id").alias("row"), F.lit("net.example.").alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched_df = with_matching_prefixes(
            skewed_df,
            make_df(spark, [("net.", "x"), ("org.", "x")], "key string, tag string"),
        )
        partition_sizes = collect_rows(
            matched_df.filter(F.size("stack") == 1)
            .groupBy(F.spark_partition_id())
            .count()
        )
    assert (
        sum(n for _, n in partition_sizes) == 20_000
        and max(n for _, n in partition_sizes) < 8_000
    )
    assert not re.search("Join|Python", get_executed_plan(matched_df))


def test_query_returns_verdict_for_every_page(spark, data_dir):
    pages = sorted(stored(data_dir, "pages", "page_id", "url"))
    expected = [brute_force_verdict(*page, queries.URL_RULES) for page in pages]
    assert sorted(collect_rows(queries.url_verdicts(spark, data_dir))) == expected
