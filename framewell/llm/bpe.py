"""BPE encoding and decoding using joins against word and vocabulary lookup tables.

Texts are split into words, each distinct word is encoded once, and the token ids are joined back
and ordered by position. Word frequencies are heavily skewed, so the join is split in two: a
bounded number of frequent words is broadcast, and only the rare words are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framewell.llm.rows import (
    checkpoint_and_free_shuffles,
    document_key,
    unnest_columns,
)
from framewell.llm.tokenizer import (
    ID_TYPE,
    TEXT_BYTES_PER_BATCH,
    WordEncoder,
    read_tokenizer,
    split_words,
)
from framewell.operators.batches import Batches, split_batches_by_size, rebatch_by_group

# Splitting uses about 20x the text size in memory, and each task runs several Python processes.
_SPLIT_BATCH_BYTES = 2 << 20
_INDEX_BATCH_BYTES = 1 << 18
_MAX_FREQUENT_WORD_LENGTH = 32
_BINS_PER_DOUBLING = 16

# Spark's per-row overhead far exceeds the cost of a join lookup, so decode several ids per row.
_IDS_PER_ROW = 16


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
        parts = split_batches_by_size([batch], "text", _SPLIT_BATCH_BYTES)
        counts = pa.chunked_array(
            split_words(part["text"]).values for part in parts
        ).value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def build_word_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each distinct UTF-8 `word` in the texts with its `count` and packed token `ids`."""
    tokenizer_json = read_tokenizer(tokenizer)

    @F.arrow_udf("binary")
    def encode_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(WordEncoder(tokenizer_json).encode_words, batches)

    return (
        docs.select(F.col("text").cast("binary").alias("text"))
        .mapInArrow(_count_words, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words_udf("word"))
    )


def _collect_frequent_words(words_df: DataFrame, limit: int) -> list[pa.Array]:
    """Collect up to `limit` of the most frequent short words and their ids, using a histogram."""
    short_words_df = words_df.filter(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    histogram = sorted(
        short_words_df.groupBy(count_bin).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    top_words = (
        short_words_df.filter(count_bin.isin(top_bins))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return [
        top_words[name].combine_chunks().cast(pa.binary()) for name in ("word", "ids")
    ]


def _lookup_frequent_indices(words: pa.Array, frequent_vocab: pa.Array) -> np.ndarray:
    """Return each word's 1-based index in `frequent_vocab`, or 0 for a rare word.

    The hash table is built on the distinct input words, the smaller side of the lookup.
    """
    dict_encoded = words.dictionary_encode()
    missing_index = len(dict_encoded.dictionary)
    matches = (
        pc.index_in(frequent_vocab, dict_encoded.dictionary)
        .fill_null(missing_index)
        .to_numpy()
    )
    vocab_indices = np.zeros(missing_index + 1, ID_TYPE)
    vocab_indices[matches] = np.arange(1, len(frequent_vocab) + 1, dtype=ID_TYPE)
    return vocab_indices[dict_encoded.indices.to_numpy()]


def _extract_rare_words(frequent_vocab: pa.Array, batches: Batches) -> Batches:
    """Emit one row per rare word occurrence, with its document key and position."""
    for batch in split_batches_by_size(batches, "text", _SPLIT_BATCH_BYTES):
        words = split_words(batch["text"])
        rare_indices = np.flatnonzero(
            _lookup_frequent_indices(words.values, frequent_vocab) == 0
        )
        doc_offsets = words.offsets.to_numpy()
        doc_indices = np.searchsorted(doc_offsets, rare_indices, side="right") - 1
        positions = (rare_indices - doc_offsets[doc_indices]).astype(np.int32)
        columns = [
            batch["identity"].take(doc_indices),
            positions,
            words.values.take(rare_indices),
        ]
        yield pa.record_batch(columns, ["identity", "position", "word"])


def _encode_word_indices(frequent_vocab: pa.Array, batches: Batches) -> Batches:
    """Encode each text as compressed 1-based `frequent_vocab` indices, with 0 for rare words."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches_by_size(batches, "text", _SPLIT_BATCH_BYTES):
        words = split_words(batch["text"])
        index_bytes = (
            _lookup_frequent_indices(words.values, frequent_vocab)
            .view(np.uint8)
            .reshape(-1, ID_TYPE.itemsize)
        )
        parts = np.split(index_bytes, words.offsets.to_numpy()[1:-1])
        compressed_indices = [compress(part.T.tobytes()) for part in parts]
        yield pa.record_batch(
            {"identity": batch["identity"], "outline": compressed_indices}
        )


def _expand_to_token_ids(frequent_ids: pa.Array, batches: Batches) -> Batches:
    """Map the word indices in `outline` to token ids, filling zeros from the `rare` column."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches_by_size(batches, "outline", _INDEX_BATCH_BYTES):
        byte_planes = [
            np.frombuffer(decompress(compressed), np.uint8).reshape(
                ID_TYPE.itemsize, -1
            )
            for compressed in batch["outline"].to_pylist()
        ]
        word_indices = np.hstack(byte_planes).T.flatten().view("<i4") - 1
        rare_ids = batch["rare"].flatten().cast(frequent_ids.type)
        word_indices[word_indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
        packed_ids = pa.concat_arrays([frequent_ids, rare_ids]).take(word_indices)

        word_ends = (
            np.append(0, np.cumsum(pc.binary_length(packed_ids).to_numpy()))
            // ID_TYPE.itemsize
        )
        offsets = word_ends[
            np.cumsum([0, *(planes.shape[1] for planes in byte_planes)])
        ]
        ids = np.frombuffer(packed_ids.buffers()[2], "<i4", offsets[-1])
        ids_per_doc = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_per_doc})


def encode(
    docs: DataFrame, tokenizer: str | None = None, *, frequent_words: int = 500_000
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, matching the tokenizers library.

    No special tokens are added. A null, empty or blank text has no ids. Each input row produces
    one output row, including duplicates and rows with a null `doc_id`.

    Args:
        tokenizer: Path to a word-level BPE tokenizer; see `read_tokenizer`.
        frequent_words: Maximum number of words (up to 32 bytes each) to broadcast. Does not affect
            the result.
    """
    words_df = checkpoint_and_free_shuffles(build_word_table(docs, tokenizer))
    frequent_vocab, frequent_ids = _collect_frequent_words(words_df, frequent_words)
    texts_df = docs.select(document_key(), F.col("text").cast("binary").alias("text"))
    key_ddl = f"identity {texts_df.dtypes[0][1]}"
    rare_ids_df = checkpoint_and_free_shuffles(
        texts_df.mapInArrow(
            partial(_extract_rare_words, frequent_vocab),
            f"{key_ddl}, position int, word binary",
        )
        .join(words_df, "word")
        .select("identity", "position", "ids")
        .repartition("identity")
        .groupBy("identity")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare"
            )
        )
    )
    joined_df = (
        texts_df.mapInArrow(
            partial(_encode_word_indices, frequent_vocab), f"{key_ddl}, outline binary"
        )
        .join(rare_ids_df, "identity", "left")
        .select(F.col("identity.doc_id").alias("doc_id"), "outline", "rare")
    )
    schema = f"doc_id {joined_df.dtypes[0][1]}, ids array<int>"
    return joined_df.mapInArrow(partial(_expand_to_token_ids, frequent_ids), schema)


def _find_text_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Find the rows where a new text starts. Relies on broadcast joins preserving row order."""
    positions = batch["position"].to_numpy()
    starts = np.flatnonzero(np.diff(positions) != 1) + 1
    if positions[starts].any():
        raise RuntimeError("the pieces of a text were reordered")
    return starts


def _concat_runs(batches: Batches) -> Batches:
    for batch, offsets in rebatch_by_group(batches, _find_text_starts):
        rows = batch["row"].take(offsets[:-1])
        runs = batch["run"]
        if runs.null_count:
            non_null_offsets = np.append(0, np.cumsum(runs.is_valid().to_numpy(False)))
            offsets = non_null_offsets[offsets].astype(np.int32)
            runs = runs.drop_null()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, runs), pa.scalar(" ", runs.type)
        )
        yield pa.record_batch({"row": rows, "text": texts})


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, keeping all other columns.

    The vocabulary is broadcast to avoid a shuffle. As in the tokenizers library, tokens are joined
    with a single space and unknown ids are skipped. Special tokens are kept. Null or empty ids
    decode to an empty string, and each input row produces one output row.
    """
    model = Tokenizer.from_str(read_tokenizer(tokenizer))
    if model.decoder is not None:
        raise ValueError("a tokenizer with a decoder of its own is not supported")
    vocab = model.get_vocab(with_added_tokens=True)
    vocab_table = pa.table(
        {"id": pa.array(vocab.values(), pa.int32()), "piece": list(vocab)}
    )
    vocab_df = F.broadcast(
        checkpoint_and_free_shuffles(
            encoded_df.sparkSession.createDataFrame(vocab_table).coalesce(1)
        )
    )

    # The placeholder field keeps the struct non-empty when `ids` is the only column.
    row_struct = F.struct("*").withField("text", F.lit(False)).dropFields("ids")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(_IDS_PER_ROW)
    )
    runs = F.transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    runs_df = encoded_df.select(row_struct.alias("row"), "ids").select(
        "row", F.posexplode(runs).alias("position", "run")
    )
    piece_cols = [f"piece_{i}" for i in range(_IDS_PER_ROW)]
    for i, piece_col in enumerate(piece_cols):
        with_id_df = runs_df.withColumn("id", F.get("run", i))
        runs_df = with_id_df.join(vocab_df.toDF("id", piece_col), "id", "left")
    runs_df = runs_df.select(
        "position", "row", F.concat_ws(" ", *piece_cols).alias("run")
    ).select(
        "position",
        F.when(F.col("position") == 0, F.col("row")).alias("row"),
        F.when(F.col("run") != "", F.col("run")).alias("run"),
    )
    schema = runs_df.select("row").schema.add("text", "string")
    return unnest_columns(runs_df.mapInArrow(_concat_runs, schema), text=F.col("text"))
