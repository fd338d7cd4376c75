"""URL filtering with explicit allow/block rules and a logistic regression fallback.

The model uses hashed character n-grams of the host and path, so it recognises concatenated words.
Classification is a single pass in the JVM with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    upper,
    when,
)

from ledgerlens.llm.batches import sanitize_text

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GRAM_SIZES = (3, 4, 5)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's identifier in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _url_ngrams(host: Column, path: Column) -> Column:
    # Uppercase the path to distinguish its n-grams from the host's.
    text = concat(lit("."), host, lit(" "), upper(path))
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in _GRAM_SIZES
    )
    return concat(*ngrams).alias("grams")


def fit_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    label: str = "blocked",
    features: int = 1 << 15,
    reg_param: float = 0.003,
) -> PipelineModel:
    """Fit the logistic regression on all rows labelled 0 or 1. Both classes must be present."""
    target = col(label).try_cast("double")
    examples = labelled_df.filter(target.isin(0, 1)).select(
        _url_ngrams(extract_host(url), extract_path(url)), target.alias("label")
    )
    if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("a URL model needs both allowed and blocked examples")
    hashing = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=features, binary=True
    )
    # Standardisation would let n-grams that occur once carry as much weight as frequent ones.
    regression = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-3)
    return Pipeline(stages=[hashing, regression]).fit(examples)


def classify_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Iterable[UrlRule] = (),
    key: str = "page_id",
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row.

    The matching rule with the longest name takes precedence, with block overriding allow on a tie.
    If no rule matches, URLs scoring at least ``threshold`` are blocked. A URL that is null or lacks
    ``://`` has an empty host and path, and is allowed with a score of 0.
    """
    host = col("host")
    path = col("path")
    score = col("block_score")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
    )
    matches = (when(r.fits(host, path), lit([r.name, r.verdict])) for r in sorted_rules)
    first_match = coalesce(*matches, lit(None).cast("array<string>"))

    parsed_df = pages.select(key, extract_host(url), extract_path(url)).toDF(
        "key", "host", "path"
    )
    probability = when(concat(host, path) != "", vector_to_array("probability")[1])
    scored_df = model.transform(parsed_df.select("*", _url_ngrams(host, path)))
    return scored_df.withColumn("block_score", probability.otherwise(0.0)).select(
        col("key").alias(key),
        host,
        path,
        first_match[0].alias("rule"),
        coalesce(
            first_match[1], when(score >= threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        score,
    )
