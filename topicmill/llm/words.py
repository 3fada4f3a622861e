"""Word tokenization and n-gram hashing for a chunk of texts, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.kernels.arrow import to_array, lengths_to_offsets, spans

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
# LOW_BYTE_MASKS[n] selects the n least significant bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers, returning uint64."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, factor in ((30, FIRST_MIXER), (27, SECOND_MIXER)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokenized texts concatenated in ``data``, each followed by a newline.

    Text ``t`` starts at byte offset ``borders[t]`` and word index ``offsets[t]``. Word ``w`` is
    ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``.
    """

    data: bytes
    borders: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    ignore_case: bool

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def _compared_bytes(self) -> bytes:
        return self.data.lower() if self.ignore_case else self.data

    def spellings(self) -> pa.Array:
        """Return every word as a binary value, for exact comparisons."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._compared_bytes())]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning 1-based IDs and the vocabulary in ID order."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy() + 1, encoded.dictionary

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Look up each word's ID in a vocabulary from ``numbered``. Unknown words map to 0."""
        return pc.index_in(self.spellings(), vocabulary).fill_null(-1).to_numpy() + 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data), "<u8", self._compared_bytes() + bytes(8), strides=1
        )
        lengths = self.ends - self.starts
        salt = mix(np.array([seed]))
        hash_sums = mix(
            (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salt
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * spans(np.ones_like(n_tail_blocks), n_tail_blocks)
        masks = LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_hashes = mix(
            (blocks[self.starts[word_idx] + offsets] & masks) ^ salt ^ mix(offsets)
        )
        np.add.at(hash_sums, word_idx, tail_hashes)
        return mix(hash_sums + lengths.astype(np.uint64))

    def sequence_hashes(
        self, start_idx: np.ndarray, lengths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Compute a signed 64-bit rolling hash of the ``lengths`` words at each start index."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes(seed) * _powers(GOLDEN, len(self)), out=prefix_sums[1:])
        inv_powers = _powers(pow(GOLDEN, -1, 1 << 64), len(self))[start_idx]
        return mix(
            (prefix_sums[start_idx + lengths] - prefix_sums[start_idx]) * inv_powers
        ).view(np.int64)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return spans(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def locate(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat word indices to text indices and positions within those texts."""
        text_idx = self.owners[word_idx]
        return text_idx, word_idx - self.offsets[text_idx]

    def at(self, text_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Invert ``locate``, clamping each position to the end of its text."""
        return self.offsets[text_idx] + np.minimum(positions, self.counts[text_idx])

    def excerpts(self, start_idx: np.ndarray, end_idx: np.ndarray) -> pa.Array:
        """Return the bytes of each word range, including the separators between its words."""
        byte_starts = np.append(self.starts, len(self.data))[start_idx].tolist()
        byte_ends = np.append(0, self.ends)[end_idx].tolist()
        return pa.array(
            [self.data[start:end] for start, end in zip(byte_starts, byte_ends)],
            pa.binary(),
        )


@dataclass(frozen=True)
class WordTokenizer:
    """Splits UTF-8 texts on ASCII ``separators``, which must include the newline.

    Null texts have no words. With ``ignore_case``, ASCII letters are lowercased for comparison
    and hashing.
    """

    separators: bytes
    ignore_case: bool = False

    def __call__(self, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        encoded = to_array(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"\n".join([*encoded, b""])
        byte_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = data.translate(
            bytes(byte not in self.separators for byte in range(256))
        )
        bounds = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
        starts = bounds[::2].copy()
        ends = bounds[1::2].copy()
        offsets = starts.searchsorted(byte_offsets)
        text_idx = np.repeat(np.arange(len(encoded)), np.diff(offsets))
        return TokenizedTexts(
            data, byte_offsets, offsets, starts, ends, text_idx, self.ignore_case
        )


WHITESPACE = b" \t\n\v\f\r"
# Matches a single word as defined by WHITESPACE_TOKENIZER.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

WHITESPACE_TOKENIZER = WordTokenizer(WHITESPACE)
UNCASED_WHITESPACE_TOKENIZER = WordTokenizer(WHITESPACE, ignore_case=True)
PUNCTUATION_TOKENIZER = WordTokenizer(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), ignore_case=True
)
