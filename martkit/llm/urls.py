"""Allow or block URLs by rules, falling back to logistic regression on character n-grams.

Features, gradients and scores are all Spark SQL expressions; no Python runs on the executors.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import workspace

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), HOST_AND_PATH_PATTERN, group
    )


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, plus a bias."""

    weights: Sequence[float]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        return self._probability(_ngram_buckets(host, path, len(self.weights)))

    def _probability(self, buckets: Column) -> Column:
        # Avoid a literal per weight: the optimizer constant-folds this one string into an array.
        weights_csv = F.lit(",".join(f"{weight:.6g}" for weight in self.weights))
        weights = F.split(weights_csv, ",").cast("array<double>")
        weight_sum = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-(weight_sum * _l2_scale(buckets) + self.bias)))


def fit_url_model(
    labelled_df: DataFrame,
    num_buckets: int = 2**14,
    num_steps: int = 20,
    learning_rate: float = 1.0,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit a model to (`url`, `blocked`) rows with full-batch AdaGrad on L2-regularized log loss.

    Each step is one aggregation that returns at most one row per bucket. Unlabelled rows are
    skipped, and rows are not deduplicated. With no training examples, every URL scores 0.5.
    """
    url, bias_bucket = F.col("url"), num_buckets
    features = _ngram_buckets(url_host(url), url_path(url), num_buckets)
    weights = [0.0] * (num_buckets + 1)
    squared_grad_sums = [1e-8] * (num_buckets + 1)
    with workspace(labelled_df.sparkSession) as store:
        label = F.col("blocked").cast("double").alias("label")
        train_df = store(labelled_df.select(features.alias("buckets"), label).dropna())
        num_examples = train_df.count()
        for _ in range(num_steps if num_examples else 0):
            model = UrlModel(weights[:bias_bucket], weights[bias_bucket])
            for bucket, grad_sum in _gradient(train_df, model).collect():
                grad = grad_sum / num_examples + l2_penalty * weights[bucket] * (
                    bucket != bias_bucket
                )
                squared_grad_sums[bucket] += grad**2
                weights[bucket] -= (
                    learning_rate * grad / math.sqrt(squared_grad_sums[bucket])
                )
    return UrlModel(weights[:bias_bucket], weights[bias_bucket])


def judge_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url` as allowed or blocked, without a shuffle.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (ties go to the first listed),
    the model's `block_probability` and the `verdict`. A matching rule sets the verdict; otherwise
    it is `block` above the threshold and `allow` at or below it. Null or malformed URLs are
    classified using an empty host and path. URLs are never truncated, and IDs may be null or
    duplicated. Other columns are ignored, and empty input yields an empty result.
    """
    host = F.col("host")
    path = F.col("path")
    url = F.col("url")
    rule_matches = [
        F.when(rule.fits(host, path), F.array(F.lit(str(rule)), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages_df.select(
            "page_id", url_host(url).alias("host"), url_path(url).alias("path")
        )
        .withColumn(
            "ruling", F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
        )
        .withColumn("block_probability", model.block_probability(host, path))
        .select(
            "page_id",
            "host",
            "path",
            F.col("ruling")[0].alias("rule"),
            F.coalesce(F.col("ruling")[1], prediction).alias("verdict"),
            "block_probability",
        )
    )


def _ngram_buckets(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets, salting host and path n-grams differently."""

    def hash_ngrams(part_name: str, part: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(part_name), ngram), F.lit(num_buckets)),
        )

    parts = {"host": host, "path": path}.items()
    return F.array_distinct(
        F.concat(*[hash_ngrams(*part, n) for part in parts for n in NGRAM_LENGTHS])
    )


def _l2_scale(buckets: Column) -> Column:
    """Return the factor that scales a URL's binary feature vector to unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _gradient(train_df: DataFrame, model: UrlModel) -> DataFrame:
    """Sum the gradient per bucket. The bias gradient uses an extra bucket after the last weight."""
    buckets = F.col("buckets")
    bias_bucket = len(model.weights)
    errors_df = train_df.select(
        buckets,
        (model._probability(buckets) - F.col("label")).alias("error"),
        _l2_scale(buckets).alias("value"),
    )
    feature_value = F.when(F.col("bucket") == bias_bucket, 1.0).otherwise(
        F.col("value")
    )
    return (
        errors_df.withColumn("bucket", F.explode(F.array_append(buckets, bias_bucket)))
        .groupBy("bucket")
        .agg(F.sum(F.col("error") * feature_value))
    )
