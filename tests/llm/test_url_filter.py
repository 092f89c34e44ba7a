import random

import pytest

from tests.compare import assert_matches_sql
from tests.llm import brute_force, corpus
from tiescape.llm import queries
from tiescape.llm.url_filter import compile_rules, classify_urls

RULES_SCHEMA = "host string, path string, verdict string"


def test_query_matches_sql(spark, odd_tables):
    actual = queries.url_verdicts(spark, odd_tables)
    assert_matches_sql(actual, odd_tables, queries.URL_VERDICTS_SQL)


def test_query_matches_brute_force(spark, odd_tables):
    pages = corpus.tables()["pages"]
    assert sorted(queries.url_verdicts(spark, odd_tables).collect()) == [
        (page_id, *brute_force.classify_url(url, queries.URL_RULES))
        for page_id, url in zip(pages["page_id"], pages["url"])
    ]


def test_hash_collisions_do_not_change_verdicts(frame):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices("abc", k=rng.randint(1, 4))
        path_chars = rng.choices("xé/", k=3)
        return ".".join(labels), "/" + "".join(path_chars[: rng.randrange(4)])

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [random_host_and_path() for _ in range(400)]
    expected = []
    for host, path in urls:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(("".join(best), rules[best]) if best else (None, "block"))
    compiled = compile_rules(
        frame([(*rule, rules[rule]) for rule in rules], RULES_SCHEMA), digest_bits=2
    )
    pages = frame([(f"https://{host}{path}",) for host, path in urls], "url string")
    assert (
        classify_urls(pages, compiled, "block").select("rule", "verdict").collect()
        == expected
    )


def test_edge_case_rules_and_rows(frame):
    rules = [("X.org", None, "block"), ("x.org", "", "allow"), (None, "/", "block")]
    rules += [("y.org", "/", None), ("y.org", "no-slash", "block"), ("", "", "block")]
    urls = ["http://x.org"] * 2 + [
        "http://" + "a." * 200_000 + "x.org/",
        "http://y.org/",
        None,
    ]
    pages = frame([(url,) for url in urls], "url string").selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    compiled = compile_rules(frame(rules, RULES_SCHEMA))
    actual = classify_urls(pages, compiled).select("rule", "verdict", "key").collect()
    assert actual == [("x.org", "block", "mine")] * 3 + [(None, "allow", "mine")] * 2
    assert classify_urls(frame([], "url string"), compiled).isEmpty()


def test_accepts_empty_rules_and_rejects_rules_over_max_bytes(frame):
    page = frame([("http://x.org/",)], "url string")
    assert (
        classify_urls(page, compile_rules(frame([], RULES_SCHEMA))).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="max_bytes"):
        compile_rules(frame([("x.org", "/", "block")], RULES_SCHEMA), max_bytes=10)
