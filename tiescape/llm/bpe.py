"""BPE encoding and decoding, with a precomputed lexicon of the corpus's frequent words.

Spark counts the raw words of the whole corpus and applies the BPE merges to the frequent ones once.
The results are compiled into a transducer that each machine memory-maps. Encoding looks words up in
it and applies merges only on a miss, so the lexicon affects performance but never the token ids.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiescape.functions.barrier import evaluate_once
from tiescape.llm.mapped import MappedArrays
from tiescape.llm.merges import Vocabulary
from tiescape.llm.strings import parent_indices_to_offsets, to_list_array
from tiescape.llm.tasks import (
    broadcast_with_cloudpickle,
    make_column_udf,
    chunk_by_weight,
    map_batches,
    get_most_frequent,
    split_text_batches,
)
from tiescape.llm.transducer import compile_transducer, transduce
from tiescape.operators.batches import lengths_to_offsets, concat_ranges
from tiescape.runtime import spread, temporary_tables

MAX_LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_BYTES = 64
_COUNT_BATCH_SIZE = 1_000_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class BpeTokenizer:
    """A broadcast vocabulary and its lexicon, reusable across DataFrames in the same session."""

    vocabulary: Broadcast
    lexicon: MappedArrays

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        vocabulary = self.vocabulary.value
        lexicon = self.lexicon.open()

        def encode_texts(texts: pa.Array) -> pa.Array:
            words, text_offsets = vocabulary.cutter.pieces(texts)
            words = words.dictionary_encode()
            is_hit, hit_ids, hit_word_index = transduce(lexicon, words.dictionary)
            misses = np.flatnonzero(~is_hit)
            miss_ids, miss_word_index = vocabulary.encode(
                words.dictionary.take(misses).to_pylist()
            )
            word_index = np.concatenate([hit_word_index, misses[miss_word_index]])
            ids = np.concatenate([hit_ids, miss_ids], dtype=np.int32)
            ids = ids[np.argsort(word_index, kind="stable")]
            offsets = parent_indices_to_offsets(word_index, len(is_hit))
            word_codes = words.indices.to_numpy()
            lengths = np.diff(offsets)[word_codes]
            ids = ids[concat_ranges(offsets[word_codes], lengths)]
            return to_list_array(ids, lengths_to_offsets(lengths)[text_offsets])

        return encode_texts

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        pre_tokenizer = self.vocabulary.value.cutter
        token_to_id = self.vocabulary.value.ids
        id_to_bytes = {
            i: pre_tokenizer.spelling(token) + pre_tokenizer.separator
            for token, i in token_to_id.items()
        }
        # Ids are offset by one; the first and last entries are sentinels for out-of-range ids.
        lookup = pa.array(
            [id_to_bytes.get(i, b"") for i in range(-1, max(id_to_bytes) + 2)],
            pa.binary(),
        )

        def decode_lists(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.values.fill_null(-1).to_numpy().clip(-1, len(lookup) - 2)
            joined = pc.binary_join(
                to_list_array(lookup.take(ids + 1), id_lists.offsets.to_numpy()), b""
            )
            if pre_tokenizer.separator:
                joined = pc.binary_replace_slice(
                    joined, -len(pre_tokenizer.separator), 2**31 - 1, b""
                )
            return _decode_utf8(joined)

        return decode_lists


def _decode_utf8(blobs: pa.Array) -> pa.Array:
    try:
        return blobs.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [blob.decode(errors="replace") for blob in blobs.to_pylist()], pa.string()
        )


def _count_words(vocabulary: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    split = vocabulary.value.cutter.pieces
    batch_counts = (
        pc.value_counts(split(batch["text"])[0])
        for batch in split_text_batches(batches)
    )
    for chunk in chunk_by_weight(batch_counts, len, _COUNT_BATCH_SIZE):
        words, counts = pa.concat_arrays(chunk).flatten()
        words = words.dictionary_encode()
        totals = np.bincount(words.indices, counts, len(words.dictionary)).astype(
            np.int64
        )
        within_limit = pc.less_equal(
            pc.binary_length(words.dictionary), MAX_LEXICON_WORD_BYTES
        )
        yield pa.record_batch({"word": words.dictionary, "count": totals}).filter(
            within_limit
        )


def build_bpe(
    docs: DataFrame, path: str, lexicon_words: int = MAX_LEXICON_WORDS
) -> BpeTokenizer:
    """Load the ``tokenizers`` file at the local ``path`` and compile the lexicon for ``docs``.

    The lexicon holds at most ``lexicon_words`` words of up to ``MAX_LEXICON_WORD_BYTES`` bytes each,
    which bounds the data collected to the driver. Empty input gives an empty lexicon, and the
    tokenizer can still encode any text.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_with_cloudpickle(
        spark, Vocabulary.parse(Path(path).read_text("utf-8"))
    )

    def make_word_encoder() -> Callable[[pa.Array], pa.Array]:
        def encode_words(words: pa.Array) -> pa.Array:
            ids, word_index = vocabulary.value.encode(words.to_pylist())
            return to_list_array(
                ids.astype(np.int32), parent_indices_to_offsets(word_index, len(words))
            )

        return encode_words

    count_fn = partial(_count_words, vocabulary)
    partial_counts = map_batches(
        docs.select("text"), count_fn, "word string, count bigint"
    )
    repeated_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    with temporary_tables(spark):
        frequent_words = spread(get_most_frequent(repeated_words, lexicon_words))
        ids_col = make_column_udf(spark, make_word_encoder, "array<int>")("word")
        words, ids = (
            frequent_words.select(col("word").cast("binary"), ids_col).toArrow().columns
        )
    arcs = compile_transducer(zip(words.to_pylist(), map(tuple, ids.to_pylist())))
    return BpeTokenizer(vocabulary, MappedArrays.publish(spark, arcs))


def encode(docs: DataFrame, bpe: BpeTokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``, without a shuffle.

    The ids match the ``tokenizers`` library with no special tokens added, no padding and no
    truncation. A special token that appears literally in the text is encoded as that token. Null
    and empty texts produce no tokens, as do blank texts if the tokenizer drops whitespace. Rows are
    encoded independently. An existing ``ids`` column is replaced and all others pass through.
    """
    encode_udf = make_column_udf(docs.sparkSession, bpe.encoder, "array<int>")
    return docs.withColumn("ids", evaluate_once(encode_udf("text")))


def decode(encoded_df: DataFrame, bpe: BpeTokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    The output matches the ``tokenizers`` library: the original text if the tokenizer preserves
    whitespace, otherwise the tokens joined by spaces. Null and unknown ids are skipped, a null list
    gives an empty string, and incomplete UTF-8 sequences become U+FFFD. An existing ``decoded``
    column is replaced and all others pass through.
    """
    decode_udf = make_column_udf(encoded_df.sparkSession, bpe.decoder, "string")
    return encoded_df.withColumn("decoded", decode_udf("ids"))
