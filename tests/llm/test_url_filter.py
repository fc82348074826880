import random
import re

import pytest

from holdfast.errors import InputError
from holdfast.llm import url_filter
from holdfast.llm.queries import URL_RULES
from holdfast.session import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, rows

# All URLs in these tests are synthetic.
RULE_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, list(urls), "page_id bigint, url string")
    )
    return url_filter.evaluate_urls(
        pages_df, create_local_df(spark, rules, RULE_SCHEMA), **options
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/es/x?a#b": (
            "É.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://a.b.example.org/en/12\n#/": (
            "a.b.example.org",
            "/en/12\n",
            "example.org/en/1",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://com/de/http://org/": ("com", "/de/http://org/", "com/de/", "block"),
        f"x://{'a.' * 10**6}com/de/{'b' * 10**6}": (
            f"{'a.' * 10**6}com",
            f"/de/{'b' * 10**6}",
            "com/de/",
            "block",
        ),
    }
    verdicts_df = apply_url_rules(spark, enumerate(cases), URL_RULES)
    assert rows(verdicts_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(verdicts_df)
    )


@pytest.mark.parametrize("bits_per_rule", [16, 0.1])
def test_bloom_filter_false_positives_do_not_change_verdicts(
    spark, as_on_a_cluster, bits_per_rule
):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices("abcde", k=rng.randint(1, 4))
        return ".".join(labels), f"/{rng.randrange(10 ** rng.randint(1, 3))}"

    rules = [
        ("hot", "", "block"),
        *[
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(400)
        ],
    ]
    pages = [
        *[(n, *generate_host_and_path()) for n in range(600)],
        *[(n, "w.hot", "/") for n in [None, None, 1, *range(400)]],
    ]

    def match_by_brute_force(host: str, path: str) -> tuple[str | None, str]:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2], len(rule[0])),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )

    verdicts_df = apply_url_rules(
        spark,
        [(n, f"s://{host}{path}") for n, host, path in pages],
        rules,
        bits_per_rule=bits_per_rule,
    )
    assert_same_rows(
        verdicts_df.collect(),
        [(n, host, path, *match_by_brute_force(host, path)) for n, host, path in pages],
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id AS page", "string(id) AS rule_host", "'/' AS rule_path"
    )
    candidate_count = url_filter._apply_bloom_filter(
        keys_df, keys_df.where("page < 3200"), n_blocks=100
    ).count()
    assert 3200 <= candidate_count < 3300


def test_path_prefixes_are_generated_only_for_candidate_hosts(spark, monkeypatch):
    prefix_dfs = []
    original_path_starts = url_filter._path_starts
    monkeypatch.setattr(
        url_filter,
        "_path_starts",
        lambda *args: prefix_dfs.append(original_path_starts(*args)) or prefix_dfs[0],
    )
    pages = [
        (n, f"s://www.{'listed' if n == 0 else n}.org/{'x' * 300}") for n in range(100)
    ]
    verdicts_df = apply_url_rules(
        spark,
        pages,
        [("listed.org", f"/{'x' * length}", "block") for length in range(199)],
    )
    assert (
        rows(verdicts_df.where("verdict = 'block'"), "page_id") == [(0,)]
        and prefix_dfs[0].count() == 199
    )


def test_handles_null_duplicate_and_conflicting_rules(spark):
    pages = [(1, "s://a/b")]
    assert rows(
        apply_url_rules(spark, pages, [(None, "/", "allow")], default="block")
    ) == [(1, "a", "/b", None, "block")]
    assert rows(
        apply_url_rules(spark, pages, [("A", None, "block")] * 2 + [("a", "", "allow")])
    ) == [(1, "a", "/b", "a", "block")]
    with pytest.raises(InputError, match="unknown verdict"):
        apply_url_rules(spark, pages, [("a", "/", None)])
