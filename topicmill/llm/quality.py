"""Document quality classifier that uses attention pooling over all passages of a document.

The model is trained on a bounded sample of labelled documents. Scoring needs only this small
model, so it runs map-side without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from topicmill.kernels.arrow import build_list_array, lengths_to_offsets
from topicmill.llm import attention
from topicmill.llm.attention import Bags, GatedAttention
from topicmill.llm.chunks import Columns, annotate, map_chunks, is_run_start
from topicmill.llm.words import UNCASED_WHITESPACE_TOKENIZER, TokenizedTexts, mix
from topicmill.plans.workspace import materialize

PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 128
# Lower bounds of the byte classes: control characters, line feed, each printable ASCII character,
# UTF-8 continuation bytes, and the lead bytes of two-, three- and four-byte characters.
BYTE_CLASS_STARTS = [0, 10, 11, *range(32, 128), 0x80, 0xC0, 0xE0, 0xF0]
BYTE_CLASSES = bytes(
    np.searchsorted(BYTE_CLASS_STARTS, range(256), "right").astype("u1") - 1
)
N_FEATURES = len(BYTE_CLASS_STARTS) + MAX_WORD_LENGTH + WORD_BUCKETS + 4


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, n_passages: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency in each passage."""
    flat_counts = np.bincount(
        passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
    )
    counts = flat_counts.reshape(n_passages, n_bins).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _flag_duplicates(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return 1 for each hash that already occurred in its group, and 0 otherwise."""
    is_duplicate = np.ones(len(hashes), np.int64)
    is_duplicate[
        np.unique(hashes.view(np.uint64) ^ mix(groups), return_index=True)[1]
    ] = 0
    return is_duplicate


def _split_passages(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts evenly, returning their passage counts and each word's and byte's passage id."""
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    rows, positions = words.locate(np.arange(len(words)))
    word_to_passage = (
        lengths_to_offsets(passage_counts)[rows]
        + positions * passage_counts[rows] // words.counts[rows]
    )
    byte_offsets = np.empty(passage_counts.sum() + 1, np.int64)
    is_start = is_run_start(word_to_passage)
    byte_offsets[word_to_passage[is_start]] = words.starts[is_start]
    byte_offsets[lengths_to_offsets(passage_counts)] = words.borders
    return (
        passage_counts,
        word_to_passage,
        np.repeat(np.arange(passage_counts.sum()), np.diff(byte_offsets)),
    )


def encode_passages(texts: pa.Array) -> Bags:
    """Extract character, word length, hashed word and repetition features for every passage.

    A text without words counts as one passage.
    """
    words = UNCASED_WHITESPACE_TOKENIZER(texts)
    passage_counts, word_to_passage, byte_to_passage = _split_passages(words)
    n_passages = passage_counts.sum()
    hashes = words.hashes()
    trigram_starts = words.windows(3)
    byte_classes = np.frombuffer(words.data.translate(BYTE_CLASSES), np.uint8)
    is_repeated_trigram = _flag_duplicates(
        words.sequence_hashes(trigram_starts, 3), words.owners[trigram_starts]
    )
    features = [
        _sqrt_frequencies(
            byte_to_passage, byte_classes, n_passages, len(BYTE_CLASS_STARTS)
        ),
        _sqrt_frequencies(
            word_to_passage,
            np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1,
            n_passages,
            MAX_WORD_LENGTH,
        ),
        _sqrt_frequencies(
            word_to_passage,
            hashes.view(np.int64) % WORD_BUCKETS,
            n_passages,
            WORD_BUCKETS,
        ),
        _sqrt_frequencies(
            word_to_passage, _flag_duplicates(hashes, word_to_passage), n_passages, 2
        ),
        _sqrt_frequencies(
            word_to_passage[trigram_starts], is_repeated_trigram, n_passages, 2
        ),
    ]
    return Bags(np.hstack(features), passage_counts)


def _encode_sample(chunk: pa.RecordBatch) -> Iterator[Columns]:
    bags = encode_passages(chunk["text"])
    doc_features = np.split(
        bags.features.astype(np.float16), lengths_to_offsets(bags.sizes)[1:-1]
    )
    yield {name: chunk[name] for name in ("draw", "label")} | {
        "n_passages": bags.sizes,
        "features": pa.array(
            [matrix.tobytes() for matrix in doc_features], pa.binary()
        ),
    }


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int, seed: int
) -> tuple[Bags, np.ndarray]:
    texts = docs.select("doc_id", col("text").cast("string"))
    sampled_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label in (0, 1)")
        .join(texts, "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64("doc_id", lit(seed)), "label")
        .limit(max_documents)
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select(
        xxhash64("doc_id", "text", "label", lit(seed)).alias("draw"), "label", "text"
    )
    ddl = "draw long, label int, n_passages long, features binary"
    encoded = materialize(
        map_chunks(labelled, _encode_sample, ddl).dropDuplicates(["draw"])
    )
    # This unpartitioned window processes only one narrow row per sampled document.
    within_budget = (
        encoded.filter(col("n_passages") <= max_passages)
        .select(
            "draw", F.sum("n_passages").over(Window.orderBy("draw")).alias("so_far")
        )
        .filter(col("so_far") <= max_passages)
    )
    sample = (
        encoded.join(broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    features = np.frombuffer(
        b"".join(blob.as_buffer() for blob in sample["features"]), np.float16
    )
    bags = Bags(features.reshape(-1, N_FEATURES), sample["n_passages"].to_numpy())
    return bags, sample["label"].to_numpy()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    n_steps: int = 1000,
    seed: int = 0,
) -> GatedAttention:
    """Train on the ``(doc_id, text)`` rows that have a ``(doc_id, label)`` with label 0 or 1.

    Training uses a random sample of at most ``max_documents`` whole documents, totalling at most
    ``max_passages`` passages of about 500 bytes each. Features are derived from the text only.

    Null ids, other label values and labels without a document are ignored. Duplicate rows count
    once, and a document with both labels counts once per label. Null text is treated as empty.
    Unless both classes are present, the model predicts the smoothed positive rate for every text,
    which is 0.5 if there are no labels.
    """
    bags, targets = _sample_training_data(
        docs, labels, max_documents, max_passages, seed
    )
    return attention.fit(bags, targets, n_steps, seed)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add ``score``, the probability of label 1, and the per-passage ``attention`` weights.

    Both depend only on the full ``text``; null text is treated as empty. Columns of the same name
    are overwritten. All rows and all other columns pass through.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        bags = encode_passages(chunk["text"])
        output = model.forward(bags)
        return {
            "score": output.scores,
            "attention": build_list_array(
                lengths_to_offsets(bags.sizes), output.attention
            ),
        }

    return annotate(docs, score_chunk, "score double, attention array<float>")
