"""Secret scanning that separates live credentials from examples by how widely they occur in the corpus.

A real credential belongs to a single owner, though it may appear in many of their repositories. A value shared by
unrelated owners is assumed to be copied from documentation. Only hashes of the values are shuffled, stored or returned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, expr, sort_array

from riskframe.functions import literals
from riskframe.llm.documents import TEXT_OR_EMPTY, drop_null_ids
from riskframe.llm.expressions import let, matches, struct
from riskframe.llm.skew import salted_left_join
from riskframe.llm.spans import find_match_spans
from riskframe.operators.columns import aggregate
from riskframe.workspace import checkpoint

# A value is an example if it meets the owner threshold, or has multiple owners and meets the repository threshold.
MIN_EXAMPLE_OWNERS = 3
MIN_EXAMPLE_REPOSITORIES = 10
MIN_ENTROPY_BITS = 2.5

# Common placeholders used in place of real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|passw|x{5}|0{8}|12345678|^[$<{%]"
# Token prefixes used by public services.
_ISSUER_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|pypi-"
)


class SecretDetector(NamedTuple):
    """A regex that captures the ``secret`` in group number ``group``, and a SQL predicate that validates it.

    Matches from a ``certain`` detector are always reported. Other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    check: str = "true"
    worthwhile: str = "true"
    certain: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        check="length(secret) >= 6",
        certain=True,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{16,}", certain=True),
    SecretDetector("hex", "[0-9a-f]{24,}", certain=True),
    SecretDetector("issued", rf"(?<![\w-])(?:{_ISSUER_PREFIXES})[\w-]{{20,}}"),
    SecretDetector(
        "jwt",
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}",
        worthwhile="contains(body, 'eyJ')",
    ),
    SecretDetector(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\sA-Za-z0-9+/=]{32,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
        worthwhile="contains(body, 'PRIVATE KEY')",
    ),
    SecretDetector(
        "url",
        r"://[^\s:/@]{1,100}+:([^\s/@]{6,200}+)@",
        group=1,
        worthwhile="contains(body, '://')",
    ),
    SecretDetector(
        "random",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
        check=" AND ".join(
            f"regexp_count(secret, '[{char_range}]+') >= 3"
            for char_range in ("A-Z", "a-z", "0-9")
        ),
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)


def find_secret_candidates(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
    min_example_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per candidate secret, with ``doc_id``, ``start``, ``end``, ``kind`` and ``certain``.

    Each row also has ``secret_hash``, corpus-wide ``n_owners`` and ``n_repositories``, and a ``verdict``: ``example``
    if the value is widely shared, else ``placeholder`` if it does not look random, else ``live``. Repositories are
    counted per owner. All NULL owners count as one, as do an owner's NULL repositories. Duplicate documents do
    not affect either count.
    """
    detector_exprs = ", ".join(_detect_candidates(detector) for detector in DETECTORS)
    selected_df = drop_null_ids(docs).select(
        "doc_id", owner, repository, expr(TEXT_OR_EMPTY)
    )
    renamed_df = selected_df.toDF("doc_id", "owner", "repository", "body")
    candidates_df = checkpoint(
        renamed_df.selectExpr(
            "doc_id", "owner", "repository", f"inline(concat({detector_exprs}))"
        )
    )

    secret_repos_df = candidates_df.select(
        "secret_hash", "owner", "repository"
    ).distinct()
    repos_per_owner_df = secret_repos_df.groupBy("secret_hash", "owner").count()
    counts_df = aggregate(
        repos_per_owner_df,
        ["secret_hash"],
        {"n_owners": "count(1)", "n_repositories": "sum(count)"},
    )
    is_example = f"n_owners >= {min_example_owners} OR (n_owners > 1 AND n_repositories >= {min_example_repositories})"
    verdict = expr(
        f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'placeholder' END"
    )
    joined_df = salted_left_join(
        candidates_df.drop("owner", "repository"), counts_df, "secret_hash", "doc_id"
    )
    return joined_df.select(
        "doc_id",
        "start",
        "end",
        "kind",
        "certain",
        *counts_df.columns,
        verdict.alias("verdict"),
    )


def scan_secrets(
    docs: DataFrame, owner: Column | str, repository: Column | str
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the certain or live results of ``find_secret_candidates`` sorted by start.

    NULL and empty texts have no spans. Duplicate rows get the same spans, rows with a NULL id are dropped,
    and other columns are ignored. Empty input returns an empty result.
    """
    findings_df = find_secret_candidates(docs, owner, repository).filter(
        "certain OR verdict = 'live'"
    )
    spans = sort_array(
        collect_set(F.struct(*findings_df.drop("doc_id").columns))
    ).alias("spans")
    doc_spans_df = (
        drop_null_ids(docs)
        .select("doc_id")
        .join(findings_df.groupBy("doc_id").agg(spans), "doc_id", "left")
    )
    return doc_spans_df.withColumn("spans", coalesce("spans", array()))


def _detect_candidates(detector: SecretDetector) -> str:
    candidate = struct(
        start="hit.start",
        end="hit.end",
        kind=literals.text(detector.kind),
        certain=str(detector.certain),
        secret_hash="sha2(secret, 256)",
        looks_live=f"NOT {matches('secret', _PLACEHOLDER_PATTERN)} AND {_entropy('secret')} >= {MIN_ENTROPY_BITS}",
    )
    secret = f"regexp_extract(hit.value, {literals.text(detector.pattern)}, {detector.group})"
    validated_candidate = let(f"if({detector.check}, {candidate}, NULL)", secret=secret)
    match_spans = find_match_spans("body", detector.pattern, detector.worthwhile)
    return f"filter(transform({match_spans}, hit -> {validated_candidate}), candidate -> candidate IS NOT NULL)"


def _entropy(value: str) -> str:
    """Build SQL for the Shannon entropy of a string's characters, in bits."""
    frequency = f"1 - length(replace({value}, sign)) / length({value})"
    frequencies = f"transform(array_distinct(split({value}, '')), sign -> {frequency})"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"
