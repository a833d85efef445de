import random
import re

import pytest

from docvec.llm import url_filter
from docvec.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

RULE_SCHEMA = "host string, path string, verdict string"

# All hosts and URLs are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "a.org/x",
        "://",
        "x://a.org",
        "x://a.org?q=/x",
        "x://a.org#/x",
        "x://A.ORG/X",
    ),
    *("x://a.org:80/x", "x://u@a.org/x", "x://.org/", "x://a.org./x", "x://ba.org/x"),
    *("x://b.com/?to=y://a.org/x", "x://É.org/\nx", "x://a.org/" + "x" * 100_000),
]
EDGE_CASE_RULES = [
    *(
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("A.org", None, "block"),
    ),
    *(("a/.org", "", "allow"), ("b.com", "", "block"), ("b.com", "", "allow")),
]


def brute_force_verdict(page_id, url, rules, default):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            verdict,
            domain.lower() + (prefix or ""),
        )
        for domain, prefix, verdict in rules
        if domain and verdict and f".{host}".endswith(f".{domain.lower()}")
        if path.startswith(prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return {
        "page_id": page_id,
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
    }


@pytest.mark.parametrize(("pages", "rules"), [(900, 120), (900, 0), (0, 120)])
def test_apply_url_rules_matches_brute_force(spark, pages, rules):
    rng = random.Random(7)

    def random_host():
        labels = rng.choices(["a", "b", "a-b", "ab"], k=rng.randint(0, 3))
        return ".".join([*labels, rng.choice(["org", "com", "co"])])

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rule_rows = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(rules)
    ]
    rule_rows += EDGE_CASE_RULES[:rules]
    urls = [
        f"http://{random_host() if n % 3 else 'b.a.org'}{random_path()}"
        for n in range(pages)
    ]
    rows = (
        [*enumerate(urls + EDGE_CASE_URLS), (None, urls[0]), (0, urls[0])]
        if pages
        else []
    )
    result_df = apply_url_rules(
        with_conflicting_columns(
            spark.createDataFrame(rows, "page_id long, url string")
        ),
        spark.createDataFrame(rule_rows, RULE_SCHEMA),
        default="block",
    )
    expected = [
        brute_force_verdict(*row, rule_rows, "block") | {"key": "mine"} for row in rows
    ]
    assert_rows_equal(
        result_df.select("page_id", "host", "path", "rule", "verdict", "key"), expected
    )


def test_skewed_host_is_spread_across_partitions(spark, monkeypatch):
    original_sort = url_filter._sorted_together
    partition_sizes = []

    def sort_and_record_sizes(probes, intervals):
        merged_df = original_sort(probes, intervals)
        partition_sizes.extend(
            row["count"] for row in merged_df.groupBy("range").count().collect()
        )
        return merged_df

    monkeypatch.setattr(url_filter, "_sorted_together", sort_and_record_sizes)
    rule_rows = [
        ("org", "/", "allow"),
        *(("b.org", f"/{n}/", "block") for n in range(6000)),
    ]
    urls = [(f"http://s{n}.b.org/{n if n % 3 else 'x'}/",) for n in range(3000)]
    pages_df = spark.createDataFrame([*urls, *urls[:1] * 3000], "url string")
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rule_rows, RULE_SCHEMA), default="block"
    )
    assert dict(result_df.groupBy("verdict").count().collect()) == {
        "allow": 4000,
        "block": 2000,
    }
    assert (
        sum(partition_sizes) < len(rule_rows) + 2 * len(urls) + 20
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
