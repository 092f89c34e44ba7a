import re
from textwrap import wrap

import pyarrow as pa
import pytest
import regex

from tests.llm import brute_force, corpus
from tiescape.llm.spot_signatures import (
    ANTECEDENTS,
    STOP_WORDS,
    SpotSigner,
    fingerprint,
    fingerprint_similarity,
    match_fingerprints,
    spot_classes,
)


def reference_spot_signatures(
    text: str | None, chain: int = 2, distance: int = 1
) -> set[tuple]:
    words = regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        following = [
            token for token in words[i:] if token not in ANTECEDENTS + STOP_WORDS
        ]
        if word in ANTECEDENTS and len(following) >= chain * distance:
            signatures.add((word, tuple(following[distance - 1 :: distance][:chain])))
    return signatures or brute_force.shingles(" ".join(words), chain + 1)


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2), (1, 3)])
def test_signature_count_matches_reference(chain, distance):
    texts = corpus.generate_texts(count=10)
    actual = (
        SpotSigner(chain=chain, distance=distance)
        .fingerprints(pa.array(texts))
        .to_pylist()
    )
    assert [len(fp) / 8 for fp in actual] == [
        len(reference_spot_signatures(t, chain, distance)) for t in texts
    ]


def test_fingerprint_ignores_boilerplate_case_and_punctuation():
    article = "The mayor of Erewhon is opening a small museum today"
    plain, with_boilerplate = SpotSigner().fingerprints(
        pa.array([article, f"Home | News\n{article.upper()}! Log in"])
    )
    assert plain == with_boilerplate and re.fullmatch(
        "[A-Za-z0-9+/]{24}", plain.as_py()
    )


def test_fingerprint_similarity_equals_jaccard_of_spot_signatures(spark, frame):
    texts = sorted(corpus.generate_texts(count=15), key=repr)
    pairs = [*zip(texts, texts[1:]), (None, "")]
    df = frame(pairs, "one string, other string")
    score = fingerprint_similarity(
        spark, fingerprint(spark, "one"), fingerprint(spark, "other")
    )
    sets = [
        (reference_spot_signatures(left), reference_spot_signatures(right))
        for left, right in pairs
    ]
    expected = [len(a & b) / len(a | b) if a | b else 1 for a, b in sets]
    assert [row[0] for row in df.select(score).collect()] == pytest.approx(expected)
    assert (
        any(0 < similarity < 1 for similarity in expected)
        and df.limit(0).select(score).isEmpty()
    )


def test_long_text_is_not_truncated():
    long_text = "the same words " * 100_000
    assert (
        len(
            set(
                SpotSigner().fingerprints(
                    pa.array([long_text, long_text + "the last ones"])
                )
            )
        )
        == 2
    )


def test_match_fingerprints_finds_all_matches(frame):
    fingerprints = dict(
        enumerate(
            SpotSigner().fingerprints(pa.array(corpus.generate_texts(4))).to_pylist()
        )
    )
    rows = [
        *fingerprints.items(),
        (0, fingerprints[0]),
        (None, fingerprints[1]),
        (-1, None),
    ]
    actual = match_fingerprints(frame(rows, "doc_id bigint, fingerprint string"), 0.6)
    sets = {doc: set(wrap(fp, 8)) for doc, fp in (fingerprints | {-1: ""}).items()}
    assert sorted(actual.collect()) == brute_force.find_similarity_classes(sets, 0.6)


def test_groups_texts_by_spot_signatures(frame):
    texts = {
        1: "the red fox ate a grey goose",
        2: "The red fox, ate a grey goose!",
        3: None,
        4: "",
    }
    actual = spot_classes(
        frame([*texts.items(), (1, texts[1]), (None, texts[1])])
    ).collect()
    assert sorted(actual) == brute_force.find_similarity_classes(
        {doc: reference_spot_signatures(texts[doc]) for doc in texts}, 0.8
    )
    assert spot_classes(frame([])).isEmpty()
