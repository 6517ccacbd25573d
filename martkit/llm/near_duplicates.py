"""Detect near-duplicate documents using MinHash banding and sequential Bayesian verification.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(VLDB 2012). This implements the variant that prunes candidates by posterior probability and
computes exact similarity for the rest.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.documents import select_id_and_text, deduplicate_by_id, exclude_ids
from martkit.llm.linking import BLOCK_SHINGLES, find_similarity_components
from martkit.llm.minhash import MinHash


def similarity_posterior(threshold: float, n_matches: int, n_compared: int) -> float:
    """Return the posterior probability that the similarity is at least `threshold`.

    Under a uniform prior the posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose
    upper tail equals the lower tail of a binomial distribution with one more trial.
    """
    return _binomial_tail(threshold, n_compared + 1)[n_matches]


def _binomial_tail(p_success: float, trials: int) -> list[float]:
    if p_success == 1:
        return [0.0] * trials + [1.0]
    log_probs = (
        math.log(math.comb(trials, k))
        + k * math.log(p_success)
        + (trials - k) * math.log1p(-p_success)
        for k in range(trials + 1)
    )
    return list(accumulate(map(math.exp, log_probs)))


@dataclass(frozen=True)
class SequentialTest:
    """Candidate filter that requires a minimum cumulative match count after each hash batch."""

    batch: int
    fewest_matches: tuple[int, ...]

    @classmethod
    def plan(
        cls, scheme: MinHash, batch: int, miss_probability: float
    ) -> "SequentialTest":
        """Build a test that splits `miss_probability` evenly across its steps."""
        batch_ends = [
            min(end, scheme.length)
            for end in range(batch, scheme.length + batch, batch)
        ]
        tails = (
            _binomial_tail(scheme.threshold, n_compared + 1)[:n_compared]
            for n_compared in batch_ends
        )
        step_budget = miss_probability / len(batch_ends)
        return cls(
            batch, tuple(sum(prob < step_budget for prob in tail) for tail in tails)
        )

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the row indices of `candidates` that may be similar to `signature`."""
        active = np.arange(len(candidates))
        matches = np.zeros(len(candidates), np.int64)
        for step, min_matches in enumerate(self.fewest_matches):
            if not len(active):
                break
            hash_slice = slice(step * self.batch, (step + 1) * self.batch)
            matches += (candidates[active, hash_slice] == signature[hash_slice]).sum(
                axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active


def near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    batch: int = 32,
    miss_probability: float = 1e-6,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Signatures of documents that share a band are compared `batch` hashes at a time. A pair is
    pruned once its probability of reaching the threshold is within the `miss_probability` budget.
    Remaining pairs are verified on their full shingle sets. `block_shingles` bounds memory usage
    and does not affect the result.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's minimum id)
    and `kept` (whether the document has that id). Null and blank texts have no shingles and match
    nothing. Texts are never truncated. Rows that share an id are treated as one document with
    their edges combined. Rows with a null id have a null component and are kept. Other columns are
    ignored, and empty input produces an empty result.
    """
    sequential_test = SequentialTest.plan(scheme, batch, miss_probability)
    items = select_id_and_text(docs).toDF("id", "text")
    return find_similarity_components(
        items, scheme, sequential_test.survivors, block_shingles
    ).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows that share an id are deduplicated to the one whose text sorts last. Rows with a null id
    and documents without words are retained.
    """
    groups = near_duplicate_groups(docs, scheme)
    return deduplicate_by_id(
        exclude_ids(docs, groups.where("NOT kept")), groups.where("kept")
    )
