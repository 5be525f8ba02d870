"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of pieces.

Spark splits the texts into words, the tokenizer runs once for each distinct word, and the ids are joined back to the
word positions. The most frequent words would be hot keys in that join, so their part of the table is broadcast and
joined map-side. Only occurrences of rare words are shuffled. They are joined to a compact form of each text, the
``outline`` column, which holds the table's row number for each word position.

Decoding joins the ids to the broadcast piece table. Both broadcast joins run on flattened Arrow lists,
which preserves order and avoids creating a Spark row per token.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clinisort.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    release_memory,
    slice_by_size,
)
from clinisort.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    text_or_empty,
    unpack_rows,
)
from clinisort.sources.files import qualify_path, read_bytes
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet

# Limits on the broadcast part of the word table: number of words and bytes per word.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 40
# The vocabulary size is capped because it is broadcast.
MAX_PIECES = 2_000_000
# Approximate number of words or ids joined per slice.
JOINED_AT_ONCE = 250_000
_ENCODE_BATCH_SIZE = 500
# Arrow rehashes the common words for each slice of texts, so use larger slices than the default.
_WORD_INDEX_SLICE_BYTES = 4 * 2**20


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled.

    The tokenizer must mark word ends and drop whitespace, since only then are a text's ids the concatenation of its
    words' ids. Other tokenizers raise ``ValueError``.
    """
    config_json = read_bytes(qualify_path(spark, path)).decode()
    config = json.loads(config_json)
    model = config["model"]
    if (
        not model.get("end_of_word_suffix")
        or model.get("dropout")
        or config.get("decoder")
    ):
        raise ValueError(
            f"{path} must be a BPE with an end-of-word suffix, without dropout or a decoder"
        )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids:
        raise ValueError(
            f"{path} keeps white space, so its words cannot be encoded one by one"
        )
    if tokenizer.get_vocab_size() > MAX_PIECES:
        raise ValueError(f"{path} has more than {MAX_PIECES:,} pieces")
    return tokenizer


def build_word_table(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        batches = (
            words.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            for start in range(0, len(words), _ENCODE_BATCH_SIZE)
        )
        encoded_batches = (
            tokenizer_bc.value.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in encoded_batches for encoding in encodings],
            pa.list_(pa.int32()),
        )

    counts = (
        documents.select(F.explode(_split_words()).alias("word"))
        .groupBy("word")
        .count()
    )
    return counts.withColumn("ids", encode_words("word"))


def encode(
    documents: DataFrame, tokenizer: Tokenizer, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with token ``ids``, identical to the tokenizer's output for the whole text.

    ``packed_ids`` holds the same ids as little-endian unsigned 32-bit integers, the format training jobs memory-map.
    No special tokens are added. A null, empty or blank text has no ids. Every input row, including duplicates, produces
    one output row, and texts are never truncated. ``max_common_words`` affects only the query plan, not the result.
    """
    return _encode_documents(
        documents, tokenizer, max_common_words, lambda ids: ids, "ids array<int>"
    )


def encode_and_decode(
    documents: DataFrame, tokenizer: Tokenizer, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Run the equivalent of ``encode`` followed by ``decode``, with one Python worker per task instead of two."""
    pieces_bc = _broadcast_piece_table(documents.sparkSession, tokenizer)
    return _encode_documents(
        documents,
        tokenizer,
        max_common_words,
        lambda ids: _decode_pieces(ids, pieces_bc.value),
        "decoded string",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with ``decoded``: the pieces, including special tokens, joined by spaces.

    Like the tokenizer, it skips ids that are not in the vocabulary. Null ids are skipped, and a null list gives "".
    """
    pieces_bc = _broadcast_piece_table(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), JOINED_AT_ONCE
            ):
                texts = _decode_pieces(batch["ids"][row_slice], pieces_bc.value)
                yield pa.record_batch(
                    {"row": batch["row"][row_slice], "decoded": texts}
                )

    inputs = encoded.select(_row_struct_without("ids"), "ids")
    decoded = inputs.mapInArrow(
        decode_batches, StructType([inputs.schema["row"]]).add("decoded", "string")
    )
    return unpack_rows(decoded, decoded=F.col("decoded")).drop("ids")


def _broadcast_piece_table(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    vocabulary = tokenizer.get_vocab()
    table = pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    return spark.sparkContext.broadcast(table)


def _encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_common_words: int,
    postprocess: Callable[[pa.Array], pa.Array],
    column_ddl: str,
) -> DataFrame:
    """Replace ``text`` with ``packed_ids`` and a ``column_ddl`` column computed by ``postprocess`` from the ids."""
    with passing_scratch(documents.sparkSession) as materialize_result:
        word_table = materialize_as_parquet(
            build_word_table(documents, tokenizer), "words"
        )
        is_common = _is_common(word_table, max_common_words)
        common_words = word_table.filter(is_common).select("word", "ids")
        rare_ids = materialize_result(
            _lookup_rare_word_ids(
                documents, common_words.select("word"), word_table.filter(~is_common)
            ),
            "rare-words",
        )
        common_by_count = (
            word_table.filter(is_common).toArrow().sort_by([("count", "descending")])
        )
    sc = documents.sparkSession.sparkContext
    words_bc, ids_bc = (
        sc.broadcast(common_by_count[name].combine_chunks()) for name in ("word", "ids")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["outline"]).to_numpy() // 4, JOINED_AT_ONCE
            ):
                id_lists = _merge_token_ids(
                    batch["outline"][row_slice], ids_bc.value, batch["rare"][row_slice]
                )
                yield pa.record_batch(
                    [
                        batch["row"][row_slice],
                        postprocess(id_lists),
                        _pack_ids(id_lists),
                    ],
                    column_names,
                )
        release_memory()

    word_indexes = apply_text_udf(
        lambda texts: _encode_word_indexes(texts, words_bc.value),
        "binary",
        _WORD_INDEX_SLICE_BYTES,
    )
    indexed = documents.select(
        _row_struct_without("text"), *key_columns(), word_indexes.alias("outline")
    )
    # Use a sort-merge join: a broadcast join would run both Python steps in one task, doubling workers per executor.
    indexed = indexed.join(rare_ids.hint("merge"), DOCUMENT_KEY, "left")
    schema = StructType(
        [indexed.schema["row"], *StructType.fromDDL(f"{column_ddl}, packed_ids binary")]
    )
    column_names = schema.names
    encoded = indexed.select("row", "outline", "rare").mapInArrow(
        encode_batches, schema
    )
    return unpack_rows(
        encoded, **{name: F.col(name) for name in column_names[1:]}
    ).drop("text")


def _split_words() -> Column:
    """Split ``text`` on spaces and newlines, which no normalisation or BPE merge crosses. Empty words have no ids."""
    return F.split(F.replace(text_or_empty(), F.lit("\n"), F.lit(" ")), " ")


def _row_struct_without(excluded_column: str) -> Column:
    """Pack all columns into a ``row`` struct, replacing ``excluded_column`` with a placeholder to save space."""
    return F.struct("*").withField(excluded_column, F.lit(False)).alias("row")


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent short words.

    The histogram stays small: n word occurrences have fewer than sqrt(2n) distinct counts.
    """
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    histogram = (
        word_table.filter(is_short).groupBy("count").agg(F.count("*").alias("words"))
    )
    top_counts = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    selected_counts = top_counts["count"].to_numpy()[
        np.cumsum(top_counts["words"].to_numpy()) <= limit
    ]
    return (
        is_short & (F.col("count") >= int(selected_counts[-1]))
        if len(selected_counts)
        else F.lit(False)
    )


def _lookup_rare_word_ids(
    documents: DataFrame, common_words: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Return a ``rare`` array per document with the token ids of each non-broadcast word, ordered by position."""
    words = documents.select(*key_columns(), "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_words()).alias("position", "word")
    )
    matched = words.join(F.broadcast(common_words), "word", "left_anti").join(
        rare_words, "word"
    )
    matched = materialize_as_parquet(
        matched.select(*DOCUMENT_KEY, "position", "ids"), "rare-positions"
    )
    return matched.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias("rare")
    )


def _encode_word_indexes(texts: pa.Array, common_words: pa.Array) -> pa.Array:
    """Encode each word, split as in ``_split_words``, as its 1-based index in ``common_words``, or 0 if it is rare.

    Indexes are stored as byte planes (all first bytes, then all second bytes, etc.), which compress well in a shuffle.
    """
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    indexes = pc.index_in(words.flatten(), common_words).fill_null(-1).to_numpy() + 1
    planes = indexes.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.array(
        [
            planes[:, start:end].tobytes()
            for start, end in pairwise(words.offsets.to_numpy())
        ],
        pa.binary(),
    )


def _merge_token_ids(
    word_indexes: pa.Array, common_ids: pa.ListArray, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Build each document's token ids, looking up common words by index and consuming its rare words in order."""
    planes = np.hstack(
        [
            np.frombuffer(packed, np.uint8).reshape(4, -1)
            for packed in word_indexes.to_pylist()
        ]
    )
    indexes = np.ascontiguousarray(planes.T).view("<i4").ravel() - 1
    indexes[indexes < 0] = len(common_ids) + np.arange(np.count_nonzero(indexes < 0))
    ids_per_word = pa.concat_arrays(
        [common_ids, rare_ids.flatten().cast(common_ids.type)]
    ).take(indexes)
    document_offsets = lengths_to_offsets(
        pc.binary_length(word_indexes).to_numpy() // 4
    )
    return to_list_array(
        ids_per_word.flatten(), ids_per_word.offsets.to_numpy()[document_offsets]
    )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    uint32_ids = id_lists.values.to_numpy().astype("<u4")
    offsets = id_lists.offsets.to_numpy()
    return pa.array(
        [uint32_ids[start:end].tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _decode_pieces(id_lists: pa.ListArray, piece_table: pa.RecordBatch) -> pa.Array:
    matches = pc.index_in(id_lists.flatten(), piece_table["id"])
    cumulative_matches = lengths_to_offsets(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = cumulative_matches[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    return pc.binary_join(
        to_list_array(piece_table["piece"].take(matches.drop_null()), offsets), " "
    )
