import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tiescape.llm import bpe, queries
from tiescape.llm.merges import Vocabulary
from tiescape.llm.transducer import compile_transducer, transduce


@pytest.fixture(scope="module")
def path():
    return bpe.resolve_tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.parse(Path(path).read_text("utf-8"))


@pytest.fixture(scope="module")
def lossless_path():
    return bpe.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def lossless(lossless_path):
    content = Path(lossless_path).read_text("utf-8")
    return Vocabulary.parse(content), Tokenizer.from_str(content)


def reference_round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


WORD_STRATEGY = st.text("abé", max_size=4).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), max_size=3).map(tuple)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_accepts_exactly_its_entries(entries, extra_words):
    words = [*entries, *extra_words]
    is_known, ids, word_index = transduce(
        compile_transducer(entries.items()), pa.array(words, pa.binary())
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert all(
        tuple(ids[word_index == i]) == entries.get(word, ())
        for i, word in enumerate(words)
    )


def test_transducer_shares_suffixes_of_words_with_different_ids():
    entries = [
        (bytes([first_byte]) + b"ing", (first_byte, 7)) for first_byte in b"abcdefghij"
    ]
    assert len(compile_transducer(entries)["arcs"]) == 10 + len("ing") + 1


def test_encoding_matches_reference_across_unicode(vocabulary, library):
    code_points = [*range(0x3100), *range(0x3100, 0x110000, 211)]
    chars = [
        chr(code_point)
        for code_point in code_points
        if not 0xD800 <= code_point < 0xE000
    ]
    pieces = [f"A{char}1{char}'S" for char in chars if char not in " \t\n\r\x0b\x0c"]
    assert (
        vocabulary.encode(pieces)[0].tolist()
        == reference_round_trip(library, " ".join(pieces))[0]
    )


@settings(deadline=None)
@given(st.lists(st.text("aehtn'!.é", max_size=120)))
def test_encoding_matches_reference_for_short_and_long_words(
    vocabulary, library, pieces
):
    ids, piece_index = vocabulary.encode(pieces)
    for i, text in enumerate(pieces):
        assert ids[piece_index == i].tolist() == reference_round_trip(library, text)[0]


def test_token_digests_match_reference(spark, odd_tables, library):
    docs = corpus.tables()["documents"]
    expected = []
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        ids, decoded = reference_round_trip(library, text)
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = queries.token_digests(spark, odd_tables)
    assert sorted(result_df.collect()) == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("apply(text") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("seen", [[], corpus.generate_texts(5)])
def test_lexicon_does_not_affect_token_ids(frame, path, library, seen):
    tokenizer = bpe.build_bpe(
        frame([(1, text) for text in seen]), path, lexicon_words=50
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "the kalomi of a",
        "the kalomi of a",
        "long words " * 50_000,
    ]
    docs = frame([(None, text) for text in texts]).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [(row.ids, row.decoded) for row in rows] == [
        reference_round_trip(library, text) for text in texts
    ]
    assert {row.key for row in rows} == {"mine"}
    assert bpe.encode(frame([]), tokenizer).isEmpty()
    invalid_ids_df = frame([(None,), ([None, -5, 0, 10**6, 1],)], "ids array<int>")
    assert [row.decoded for row in bpe.decode(invalid_ids_df, tokenizer).collect()] == [
        "",
        '! "',
    ]


FRAGMENTS = [*"  \n\n\t\x1c\x85\xa0\u2003\u3000a1!'s<é«あ😀", "the", "<|endoftext|>"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_lossless_pretokenization_preserves_word_boundaries(lossless, texts):
    vocabulary, reference = lossless
    pieces, offsets = vocabulary.cutter.pieces(pa.array(texts, pa.string()))
    ids, piece_index = vocabulary.encode(pieces.to_pylist())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[(start <= piece_index) & (piece_index < end)].tolist()
            == reference_round_trip(reference, text)[0]
        )


def test_lossless_tokenizer_round_trips_all_texts(frame, lossless_path, lossless):
    reference = lossless[1]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.generate_texts(5),
        "a\n\n<|endoftext|>  b ",
        " " * 5000,
    ]
    docs = frame(list(enumerate(texts)))
    tokenizer = bpe.build_bpe(docs, lossless_path)
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [row.ids for row in rows] == [
        reference_round_trip(reference, text)[0] for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    truncated_ids = reference_round_trip(reference, "a😀")[0][:-1]
    decoded = (
        bpe.decode(frame([(truncated_ids,)], "ids array<int>"), tokenizer)
        .first()
        .decoded
    )
    assert decoded == reference.decode(truncated_ids) == "a\ufffd"


@pytest.mark.parametrize(
    ("part", "option"),
    [("pre_tokenizer", "add_prefix_space"), ("model", "byte_fallback")],
)
def test_rejects_unsupported_tokenizer_options(lossless_path, part, option):
    config = json.loads(Path(lossless_path).read_text("utf-8"))
    config[part][option] = True
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.parse(json.dumps(config))
