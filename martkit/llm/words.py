"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martkit.llm.ragged import Ragged


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).view(
        np.int64
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: one row of `ids` per text, indexing the batch's `vocabulary`."""

    vocabulary: pa.Array
    ids: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace (U+0009 to U+000D and space). Null texts yield no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        ids = Ragged.from_lengths(
            encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, ids)._without_blanks()

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters, then split the texts into words."""
        return cls.of(pc.ascii_lower(texts))

    def reduced_to(self, char_class: str) -> "Words":
        """Lowercase all letters, strip characters outside `char_class` and drop empty words."""
        lowercased = pc.utf8_lower(self.vocabulary)
        encoded = pc.replace_substring_regex(
            lowercased, f"[^{char_class}]+", ""
        ).dictionary_encode()
        return Words(
            encoded.dictionary, self.look_up(encoded.indices.to_numpy())
        )._without_blanks()

    def look_up(self, lookup_table: np.ndarray) -> Ragged:
        """Map each word to its entry in a lookup table indexed by vocabulary ID."""
        return self.ids.holding(lookup_table[self.ids.values])

    def hashes(self) -> Ragged:
        """Map each word to a 64-bit hash that is stable across batches."""
        return self.look_up(hash_words(self.vocabulary))

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word in the batch."""
        return np.bincount(self.ids.values, minlength=len(self.vocabulary))

    def _without_blanks(self) -> "Words":
        blank_id = self.vocabulary.index("").as_py()
        if blank_id < 0:
            return self
        ids = self.ids.where(self.ids.values != blank_id)
        vocabulary = pa.concat_arrays(
            [self.vocabulary[:blank_id], self.vocabulary[blank_id + 1 :]]
        )
        return Words(vocabulary, ids.holding(ids.values - (ids.values > blank_id)))
