"""Predefined corpus queries that read a directory of Parquet tables and return compact results."""

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tiescape.functions.barrier import evaluate_once
from tiescape.llm import bpe
from tiescape.llm.id_digests import digest_ids
from tiescape.llm.line_dedup import drop_repeated_lines
from tiescape.llm.mixing import assign_cyclic_weights, plan_mix
from tiescape.llm.ngram_join import ngram_classes
from tiescape.llm.personal_data import find_personal_data
from tiescape.llm.prefix_trie import Trie, build_prefix_trie, build_turn_paths
from tiescape.llm.spelling import group_variants, extract_words
from tiescape.llm.substring_dedup import remove_repeated_windows
from tiescape.llm.suffix_dedup import remove_duplicate_substrings
from tiescape.llm.tasks import make_column_udf
from tiescape.llm.top_products import quantize, top_k_inner_products
from tiescape.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tiescape.llm.url_filter import compile_rules, classify_urls

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = 3, 1, 2
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
TOXICITY_THRESHOLD = 0.5
BASE_PII_KINDS = "email", "ip", "card", "phone"

# Each URL rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _make_id_digest_fn() -> Callable[[pa.Array], pa.Array]:
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        rows = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array([sha256(ids).hexdigest() for ids in rows], pa.string())

    return hash_token_ids


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer = bpe.build_bpe(docs, bpe.resolve_tokenizer_path(TOKENIZER))
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        make_column_udf(spark, _make_id_digest_fn, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a source mix of 1.5 times the corpus size, with at most two epochs per source."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def trigram_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose word trigram sets have a Jaccard similarity of at least 0.9."""
    return ngram_classes(read_table(spark, sf_dir, "documents"), width=3, threshold=0.9)


TRIGRAM_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""


def largest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return a predicate for the 20% of doc ids whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the documents in ``sf_dir``, excluding held-out labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, sf_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, including the terms and examples that explain the score."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxicity.terms",
        "toxicity.evidence",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL according to the longest matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified = classify_urls(read_table(spark, sf_dir, "pages"), compile_rules(rules))
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules (domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
    coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and locate PII per document: email and IP addresses, card, phone and other numbers."""
    detections = find_personal_data(read_table(spark, sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id", evaluate_once(col("spans")).alias("found")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents and summarize each document."""
    cleaned = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    text_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


REPEATED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
        FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize each document."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_window_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word windows that repeat anywhere in the corpus and summarize each document."""
    cleaned = remove_repeated_windows(read_table(spark, sf_dir, "documents"), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


REPEATED_WINDOW_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, size = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def trie_report(trie: Trie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of conversations that end there."""
    digests = digest_ids(trie.ends, "ending", "conv_id", "ends_sha256")
    terminal_nodes = trie.nodes.join(digests.hint("merge"), "ending")
    nonterminal_nodes = trie.nodes.filter("ending IS NULL").withColumn(
        "ends_sha256", sha2(lit(""), 256)
    )
    count_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    nodes = terminal_nodes.unionByName(nonterminal_nodes)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_columns, "ends_sha256", "n_tokens"
    )


def shared_openings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens that prefix caching would save."""
    return trie_report(
        build_prefix_trie(build_turn_paths(read_table(spark, sf_dir, "conversations")))
    )


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each sufficiently long word in the documents to its more frequent spelling, if any."""
    return group_variants(extract_words(read_table(spark, sf_dir, "documents")))
