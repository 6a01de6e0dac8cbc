import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.compare import assert_same_rows
from tests.frames import create_df
from textlens.llm import queries, queries_sql
from textlens.llm.ranges import range_index
from textlens.llm.url_filter import apply_url_rules

PAGE = "page_id bigint, url string"
RULE = "verdict string, host string, path string"


def run_url_filter(spark, urls, rules, **options):
    return apply_url_rules(
        create_df(spark, enumerate(urls), PAGE),
        create_df(spark, rules, RULE),
        **options,
    )


def test_parses_urls_and_applies_rules(spark):
    long_host = "a" * 400 + ".example.com"
    cases = [
        (
            "https://WWW.Example.COM/en/Page?x=/es/#y",
            "www.example.com",
            "/en/Page",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://Ä.net/es/\n1", "Ä.net", "/es/\n1", "net/es/", "block"),
        (
            f"x://{long_host}/en/{'p' * 50_000}",
            long_host,
            f"/en/{'p' * 50_000}",
            "example.com/en/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        run_url_filter(spark, [case[0] for case in cases], queries.URL_RULES)
        .drop("page_id")
        .collect(),
        cases,
    )


def test_matches_brute_force_rule_evaluation(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "a b", "é", ""], k=rng.randint(1, 4))
        )

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host(),
            rng.choice([generate_path(), generate_path(), None]),
        )
        for _ in range(300)
    ]
    rules += [
        ("block", None, "/"),
        (None, "a", "/xxx"),
        ("maybe", "b", "/yyy"),
        *rules[:20],
    ]
    url_parts = [(generate_host(), generate_path()) for _ in range(1500)]

    def build_expected_row(host, path):
        matches = [
            (
                len(domain + (prefix or "")),
                len(domain),
                verdict,
                domain + (prefix or ""),
            )
            for verdict, domain, prefix in rules
            if domain
            and verdict in ("allow", "block")
            and f".{host}".endswith(f".{domain}")
            and path.startswith(prefix or "")
        ]
        return (
            (host, path, max(matches)[3], max(matches)[2])
            if matches
            else (host, path, None, "block")
        )

    result_df = run_url_filter(
        spark,
        [f"http://{host}{path}" for host, path in url_parts],
        rules,
        default="block",
    )
    assert_same_rows(
        result_df.drop("page_id", "url").collect(),
        [build_expected_row(*parts) for parts in url_parts],
    )


def test_skewed_url_is_distributed_across_partitions(spark, many_partitions):
    result_df = run_url_filter(
        spark, ["http://example.com/en/"] * 3000, queries.URL_RULES
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 1000


def test_empty_tables_and_column_name_collisions(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).collect() == []
    assert run_url_filter(spark, [], []).collect() == []
    pages_df = create_df(spark, [(None, "http://a.com/")], PAGE)
    pages_df = pages_df.withColumns(
        {name: lit("mine") for name in ("row", "key", "range", "host", "a.b")}
    )
    actual = apply_url_rules(pages_df, create_df(spark, [], RULE)).first()
    assert [
        actual[name] for name in ("row", "key", "range", "a.b", "host", "rule")
    ] == [*["mine"] * 4, "a.com", None]
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [], default="maybe")


@pytest.mark.parametrize(
    "points", [[], [3], [1, 4], [0, 2, 3, 7], [1, 2, 3, 4, 5, 6, 1 << 60]]
)
def test_range_index_counts_boundaries_at_or_below_key(spark, points):
    actual = (
        spark.range(-1, 9, numPartitions=1)
        .select("id", range_index(col("id"), points))
        .collect()
    )
    assert all(index == sum(point <= key for point in points) for key, index in actual)


def test_query_matches_sql_reference(spark, corpus, corpus_sql):
    assert_same_rows(
        queries.filter_urls(spark, corpus).collect(),
        corpus_sql(queries_sql.URL_VERDICTS),
    )
