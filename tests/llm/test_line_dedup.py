from collections import Counter

from tests.compare import assert_matches_sql
from tests.llm import brute_force, corpus
from tests.llm.corpus import FOOTER
from tiescape.llm import queries
from tiescape.llm.line_dedup import drop_repeated_lines


def test_query_matches_sql(spark, odd_tables):
    actual = queries.repeated_line_removal(spark, odd_tables)
    assert_matches_sql(actual, odd_tables, queries.REPEATED_LINE_REMOVAL_SQL)


def test_query_matches_brute_force(spark, odd_tables):
    docs = corpus.tables()["documents"]
    expected = brute_force.remove_repeated_lines(
        dict(zip(docs["doc_id"], docs["text"]))
    )
    assert (
        sorted(queries.repeated_line_removal(spark, odd_tables).collect()) == expected
    )


def test_edge_case_rows(frame):
    short = "é" * 19
    exact = "é" * 20
    twice = "this line is under two ids only"
    upper = exact.upper()
    retained = f"{short}\n{exact}\n{FOOTER}\n{FOOTER}"
    cases = [
        ((1, f"{short}\n{exact}\n{twice}"), (f"{short}\n{twice}", 3, 1)),
        ((1, f"{short}\n{exact}\n{twice}"), (f"{short}\n{twice}", 3, 1)),
        ((1, f"{FOOTER}\n{twice}\n"), (f"{twice}\n", 3, 1)),
        (
            (2, f"{short}\n {exact}\r\n{twice}\n{upper}"),
            (f"{short}\n{twice}\n{upper}", 4, 1),
        ),
        ((3, f"{FOOTER.upper()}\nx\n" * 20_000), ("x\n" * 20_000, 40_001, 20_000)),
        ((4, retained), (retained, 4, 0)),
        ((None, f"{FOOTER}"), ("", 1, 1)),
        ((None, twice), (twice, 1, 0)),
        ((5, None), (None, 1, 0)),
        ((6, ""), ("", 1, 0)),
    ]
    docs = frame([row for row, _ in cases]).selectExpr("*", "'old' AS n_lines")
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    actual = cleaned.select("doc_id", "text", "n_lines", "n_dropped", "lines").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], *expected, "mine") for row, expected in cases
    )


def test_empty_input(frame):
    assert drop_repeated_lines(frame([])).collect() == []
