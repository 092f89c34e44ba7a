"""Build a training token mix from raw documents: filter, clean, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All but the last return the ``documents``
columns and drop any others. All columns are nullable, and empty input produces empty output. No
stage truncates text, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tiescape.llm import bpe, queries
from tiescape.llm.line_dedup import drop_repeated_lines
from tiescape.llm.mixing import assign_cyclic_weights, mix_sources
from tiescape.llm.ngram_join import drop_near_duplicates
from tiescape.llm.toxicity import score_toxicity
from tiescape.runtime import Scratch, temporary_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows scoring below 0.5 on a toxicity model trained on the labelled data in ``sf_dir``.

    Each row is scored independently on its full text. Null or empty text gets no toxic votes.
    """
    scored = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("toxicity.score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents and recompute ``n_chars``.

    No rows are dropped, even if their text is very long or ends up empty. Null text stays null.
    """
    cleaned = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_near_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Full texts are compared. Rows that share an id are reduced to one. Rows with a null id or no
    words are not assigned to a group.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample rows so that each source reaches its target share of the word count.

    Repeated rows keep their id. Text is never truncated, and rows with no words are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_BUDGET, queries.MAX_EPOCHS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and the SHA-256 digest of the decoded text.

    Text is encoded without truncation. Null or blank text produces no tokens.
    """
    tokenizer = bpe.build_bpe(docs, bpe.resolve_tokenizer_path(queries.TOKENIZER))
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "source",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", keep_one_per_near_duplicate_group),
    ("source_mixing", mix_to_source_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Tables are stored under ``spark.checkpoint.dir``. A stage's temporary tables are deleted when it
    finishes, intermediate outputs after the last stage, and the result when the application exits.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    result_scratch = Scratch(spark)
    with Scratch(spark) as intermediate_scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with temporary_tables(spark):
                destination = (
                    result_scratch
                    if stage_number == len(STAGES)
                    else intermediate_scratch
                )
                docs = destination.save(stage(spark, docs, sf_dir))
    return docs
