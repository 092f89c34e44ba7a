"""All addresses and numbers in these tests are synthetic or published test values."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm import brute_force, corpus
from tiescape.llm import queries
from tiescape.llm.personal_data import find_personal_data, mask_personal_data

FRAGMENTS = [
    *"😀é\n -.@+(_a7",
    " and ",
    "ann.lee+x@mail.example.org",
    "a@b.c_d@e.f",
    "10.0.0.255",
    "10.0.0.256",
    "000000000000001.2.3.4",
    "99999999999.1.1.1",
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "378282246310005",
    "+1 (555) 010-0199",
    "+49 30",
    "order version ",
]


def spans(frame, texts, **options):
    result = find_personal_data(frame([(None, text) for text in texts]), **options)
    return [row.spans for row in result.collect()]


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    texts += corpus.EDGE_CASE_TEXTS
    docs = pa.table({"doc_id": range(len(texts)), "text": texts, "spans": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = queries.personal_data_spans(spark, str(tmp_path))
    for row, text in zip(sorted(actual.collect()), texts, strict=True):
        expected = brute_force.find_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in expected) for kind in queries.BASE_PII_KINDS
        )
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_checksums_validate_matches_and_context_words_adjust_confidence(frame):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31, 0.9)],
        "IBAN DE89370400440532013000": [("iban", 5, 27, 1.0)],
        "IBAN DE89370400440532013001": [],
        "4111111111111111": [("card", 0, 16, 0.8)],
        "Visa 4111111111111111": [("card", 5, 21, 1.0)],
        "order 4111111111111111": [("card", 6, 22, 0.5)],
        "078-05-1120": [],
        "078-05-1120 is my SSN": [("ssn", 0, 11, 0.7)],
        "SSN 000-05-1120": [],
        "call (555) 010-0199": [("local_phone", 5, 19, 0.7)],
        "recall (555) 010-0199": [],
    }
    assert spans(frame, cases) == list(cases.values())


def test_long_repetitive_inputs_and_many_matches(frame):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@" + "b." * 200_000,
        "é a@b.c" * 30_000,
    ]
    actual = spans(frame, texts)
    assert list(map(len, actual)) == [0, 0, 1, 30_000]
    assert actual[3][-1][1:3] == (len(texts[3]) - 5, len(texts[3]))


def test_masking(frame):
    cases = {
        "😀 a@b.c, é 1.2.3.4!": "😀 <EMAIL>, é <IP>!",
        "﻿x x@1.2.3.4.org": "﻿x <EMAIL>",
        "clean": "clean",
        None: None,
    }
    masked = mask_personal_data(
        find_personal_data(frame([(1, text) for text in [*cases] * 2]))
    )
    assert [row.text for row in masked.collect()] == [*cases.values()] * 2
    assert mask_personal_data(find_personal_data(frame([]))).isEmpty()
