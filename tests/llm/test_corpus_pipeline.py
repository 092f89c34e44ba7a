from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force, corpus
from tiescape.llm import bpe, queries

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, odd_tables, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, odd_tables).collect()
    raw, non_toxic, cleaned, deduplicated, mixed = stage_inputs
    assert all(
        list(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in stage_inputs
    )

    labels = dict(zip(*corpus.tables()["labels"].values()))
    assert sorted(non_toxic) == [
        row for row in sorted(raw) if not labels.get(row.doc_id)
    ]

    assert (
        sum(corpus.FOOTER.lower() in (row.text or "").lower() for row in cleaned) == 1
    )
    assert len(cleaned) == len(non_toxic) and all(
        r.n_chars == len(r.text) for r in cleaned if r.text
    )

    classes = brute_force.find_similarity_classes(
        {r.doc_id: brute_force.shingles(r.text, 5) for r in cleaned}, 0.8
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in classes}
    )
    assert len(deduplicated) < len(cleaned)

    words_before, words_after = (
        sum(len(brute_force.words(r.text)) for r in rows)
        for rows in (deduplicated, mixed)
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)

    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.TOKENIZER))
    expected = [
        (row.doc_id, reference.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    assert sorted((row.doc_id, row.ids) for row in encoded) == sorted(expected)


@pytest.mark.parametrize(
    "stage, kept", list(zip(corpus_pipeline.STAGES, [5, 5, 4, None, 5]))
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_tables, frame, stage, kept
):
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        (3, "ka lo " * 50_000, None, None, None),
    ]
    rows += [(2, "the same row twice", "en", "a", 18)] * 2
    result_df = stage[1](spark, frame(rows, DOCUMENTS_SCHEMA), odd_tables)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts.total() == kept if kept else id_counts == {2: 4, 3: 1}
    assert stage[1](spark, frame([], DOCUMENTS_SCHEMA), odd_tables).collect() == []


def test_pipeline_returns_empty_output_for_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pa.table(corpus.tables()[name])[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
