"""Quality filtering: fixed rules on length and repetition, then a hashed n-gram likelihood ratio.

Token unigrams and bigrams are hashed into buckets. Their counts give one multinomial for trusted documents
and one for the whole corpus (Xie et al., 2023). A document's score is its log-likelihood ratio per n-gram:
near zero if it reads like the trusted ones, and far below if it is made of what they avoid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from riskframe.functions import literals
from riskframe.llm.documents import (
    TEXT_OR_EMPTY,
    drop_null_ids,
    select_id_and_text,
    with_struct_fields,
)
from riskframe.llm.expressions import WORD_PATTERN, let, struct, split_words
from riskframe.llm.id_sets import with_membership_flag

NUM_BUCKETS = 1 << 14
PSEUDO_COUNT = 10.0
# In nats per n-gram: a typical n-gram of a kept document is at least 78% as likely in trusted text as in raw.
MIN_SCORE = -0.25

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Weights are whole numbers of this fraction of a nat, so a document's sum is exact.
_FIXED_POINT_SCALE = 10_000
_TOKEN_PATTERN = literals.text(r"[^\p{Punct}\s]+|\p{Punct}+")
_SYMBOL_PATTERN = literals.text("[#*$%&|<>]")


def fit_ngram_weights(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = NUM_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> list[float]:
    """The log of trusted over raw probability for each bucket, counted over all documents in one pass.

    ``trusted`` lists the ``doc_id`` of the documents to resemble; NULL, unknown and repeated ids do no harm.
    ``pseudo_count`` draws thinly observed buckets towards no preference. Without any trusted text, all
    weights are 0 and every document scores 0.
    """
    ngrams = _explode_ngram_buckets(
        with_membership_flag(select_id_and_text(docs), trusted, "is_trusted"), buckets
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(count_if("is_trusted"), count("bucket"))
        .dropna()
        .collect()
    )

    trusted_share = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    weights = [0.0] * buckets
    for bucket, in_trusted, in_all in counts:
        weights[bucket] = math.log(
            (in_trusted + pseudo_count) / (in_all * trusted_share + pseudo_count)
        )
    return weights


def score_quality(
    docs: DataFrame, weights: Sequence[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Add each document's measures, its ``score`` and whether it is ``kept``. This needs no shuffle.

    The measures are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one) and ``n_repeat_words`` (words in a window that the text has twice). ``base_failed`` marks
    a text that is too short or too repetitive. Any other is kept from ``min_score`` on, a tie included.

    NULL and empty texts measure and score 0, and fail. Repeated rows are judged alike, and a row without an
    id is left out. Other columns stay, unless a result has their name. An empty table gives an empty result.
    """
    units = literals.numeric_array(
        (round(weight * _FIXED_POINT_SCALE) for weight in weights), "INT"
    )
    total = f"aggregate(ngrams, 0L, (total, bucket) -> total + {units}[bucket])"
    verdict = struct(
        n_words="CAST(size(words) AS BIGINT)",
        word_chars="CAST(length(array_join(words, '')) AS BIGINT)",
        n_symbols=f"CAST(regexp_count(body, {_SYMBOL_PATTERN}) AS BIGINT)",
        n_dup_lines="CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)",
        n_repeat_words="repeated",
        base_failed="failed",
        kept=f"NOT failed AND score >= {literals.double(min_score)}",
        score="score",
    )
    measured = let(
        verdict,
        body=TEXT_OR_EMPTY,
        words=split_words("body"),
        lines=f"filter(split(body, chr(10)), line -> line RLIKE {WORD_PATTERN})",
        repeated=_count_repeated_words("words"),
        failed=f"size(words) < {MIN_WORDS} OR 100 * repeated > {MAX_REPEAT_PERCENT}L * size(words)",
        ngrams=_hash_ngrams("body", len(weights)),
        score=f"{total} / ({_FIXED_POINT_SCALE}D * greatest(size(ngrams), 1))",
    )
    return with_struct_fields(drop_null_ids(docs), expr(measured))


def _split_tokens(text: str) -> str:
    """Runs of punctuation are tokens of their own, and case counts."""
    return f"regexp_extract_all({text}, {_TOKEN_PATTERN}, 0)"


def _bucket(buckets: int, *token_hashes: str) -> str:
    combined = (
        token_hashes[0]
        if len(token_hashes) == 1
        else f"hash({', '.join(token_hashes)})"
    )
    return f"pmod({combined}, {buckets})"


def _hash_ngrams(text: str, buckets: int) -> str:
    """The buckets of all unigrams and bigrams of a text."""
    unigram = _bucket(buckets, "token")
    bigram = _bucket(buckets, "tokens[last]", "token")
    unigrams = f"transform(tokens, token -> {unigram})"
    bigrams = f"transform(slice(tokens, 2, size(tokens)), (token, last) -> {bigram})"
    return let(
        f"concat({unigrams}, {bigrams})",
        tokens=f"transform({_split_tokens(text)}, token -> hash(token))",
    )


def _explode_ngram_buckets(marked: DataFrame, buckets: int) -> DataFrame:
    """The same buckets as rows, beside ``is_trusted``. Having no lambda, this is compiled, and takes half the time."""
    split = marked.selectExpr("is_trusted", f"{_split_tokens('text')} AS tokens")
    neighbours = "inline_outer(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (token, successor)"
    unigram = f"if(token IS NULL, NULL, {_bucket(buckets, 'hash(token)')})"
    bigram = f"if(successor IS NULL, NULL, {_bucket(buckets, 'hash(token)', 'hash(successor)')})"
    pairs = split.selectExpr("is_trusted", neighbours)
    return pairs.selectExpr(
        "is_trusted", f"explode(array({unigram}, {bigram})) AS bucket"
    )


def _count_repeated_words(word_list: str) -> str:
    """Most texts have no two windows with one hash. In the others, just those windows are spelled out and compared."""
    by_hash = struct(key="window_hash", first="first")
    by_phrase = struct(
        key=f"array_join(slice({word_list}, first + 1, {REPEAT_WINDOW}), ' ')",
        first="first",
    )
    covered = let(
        "aggregate(gains, 0L, (total, gain) -> total + gain)",
        suspects=_find_duplicate_windows(
            f"transform(windows, (window_hash, first) -> {by_hash})"
        ),
        starts="sort_array({})".format(
            _find_duplicate_windows(f"transform(suspects, first -> {by_phrase})")
        ),
        gains=f"transform(starts, (first, place) -> least({REPEAT_WINDOW}, get(starts, place + 1) - first))",
    )
    all_differ = "size(array_distinct(windows)) = size(windows)"
    counted = let(
        f"if({all_differ}, 0L, {covered})",
        windows=_window_hashes(word_list, REPEAT_WINDOW),
    )
    return f"if(size({word_list}) > {REPEAT_WINDOW}, {counted}, 0L)"


def _window_hashes(word_list: str, width: int) -> str:
    """A hash for each window, made from those of its two halves, which overlap if ``width`` is odd."""
    if width == 1:
        return f"transform({word_list}, word -> xxhash64(word))"
    step = width // 2
    fronts = f"slice(halves, 1, size(halves) - {step})"
    backs = f"slice(halves, {step + 1}, size(halves))"
    joined = (
        f"zip_with({fronts}, {backs}, (front, back) -> shiftleft(front, {step}) ^ back)"
    )
    return let(joined, halves=_window_hashes(word_list, width - step))


def _find_duplicate_windows(windows: str) -> str:
    """The ``first`` of each window whose ``key`` another has too. Sorting puts those side by side."""
    has_equal = "item.key IN (get(ordered, place - 1).key, get(ordered, place + 1).key)"
    return let(
        f"filter(ordered, (item, place) -> {has_equal}).first",
        ordered=f"sort_array({windows})",
    )
