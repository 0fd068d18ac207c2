"""Detect credentials in text and classify them by how many owners share them across the corpus.

A key that appears under many owners was copied from documentation or test code. A random-looking
key with only a few owners is probably real. Everything here runs in the JVM.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tranchebook.llm.columns import extract_substrings, text_or_empty
from tranchebook.llm.frames import ROW_COLUMN, unpack_row, pack_row
from tranchebook.operators.joins import lookup
from tranchebook.scratch import stage

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of secret, using leftmost, non-overlapping matches of a Java regex.

    The secret is capture group ``secret_group``, which must end the match. Matches whose secret is
    shorter than ``min_length`` are dropped. ``clues`` is an optional substring prefilter: every
    match must contain one of them, and the regex is skipped for texts that contain none.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 0
    clues: tuple[str, ...] = ()

    def finds_any(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        passes_prefilter = reduce(
            operator.or_, map(text.contains, self.clues), F.lit(not self.clues)
        )
        return passes_prefilter & text.rlike(self.pattern)

    def matches(self, text: Column) -> Column:
        """Return each match's secret, length and gap from the previous match, or null if none."""
        gaps = F.transform(F.split(text, self.pattern), F.length)
        lengths = F.transform(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), F.length
        )
        secrets = F.regexp_extract_all(text, F.lit(self.pattern), self.secret_group)
        entries = F.arrays_zip(
            gaps.alias("gap"), lengths.alias("length"), secrets.alias("secret")
        )
        return F.when(
            self.finds_any(text),
            F.filter(entries, lambda entry: entry["length"].isNotNull()),
        )


GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
        clues=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{32,}"),
)

# Published GitHub and Slack token formats, and passwords embedded in URLs.
SERVICE_DETECTORS = (
    Detector("github", "gh[pousr]_[A-Za-z0-9]{36,}", clues=("_",)),
    Detector("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", clues=("xox",)),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", secret_group=1, clues=("://",)),
)


@dataclass(frozen=True)
class SecretPolicy:
    """The detectors to run and the criteria for classifying a candidate as harmless."""

    detectors: tuple[Detector, ...] = GENERIC_DETECTORS + SERVICE_DETECTORS
    example_owners: int = 5
    example_repositories: int = 8
    placeholder_pattern: str = "(?i)example|placeholder|changeme|dummy|your[_-]|xxxxx"
    min_distinct_characters: int = 5

    def looks_live(self, secret: Column) -> Column:
        """Return whether a secret could be real, based only on its characters."""
        n_distinct = F.size(F.array_distinct(F.split(secret, "")))
        return (n_distinct >= self.min_distinct_characters) & ~secret.rlike(
            self.placeholder_pattern
        )

    def verdict(
        self, n_owners: Column, n_repositories: Column, looks_live: Column
    ) -> Column:
        """Return ``example`` if widely copied, else ``live`` or ``placeholder`` per ``looks_live``."""
        is_example = (n_owners >= self.example_owners) & (
            n_repositories >= self.example_repositories
        )
        return F.when(is_example, EXAMPLE).when(looks_live, LIVE).otherwise(PLACEHOLDER)


def scan_secrets(
    docs: DataFrame, owner: str, repository: str, policy: SecretPolicy = SecretPolicy()
) -> DataFrame:
    """Add ``secrets``: the candidates in each row's ``text``, sorted by start and then by detector.

    Each candidate has its ``kind``, the match's ``start`` and exclusive ``end`` as 0-based code
    point offsets, ``secret_start``, the SHA-256 ``secret_hash``, the corpus-wide ``n_owners`` and
    ``n_repositories`` of that hash, and a ``verdict``. The ``repository`` column identifies a
    repository within the ``owner``; in both columns, null counts as a distinct value.

    All rows are returned, including duplicates, which do not inflate the counts. Null or empty text
    has no candidates. An existing ``secrets`` column is replaced, and all others pass through. Only
    texts with a match are shuffled or written to the scratch directory, which needs the same access
    restrictions as the corpus.
    """
    return unpack_row(
        _scan_documents(docs, owner, repository, policy), {"secrets": F.col("secrets")}
    )


def redact_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    policy: SecretPolicy = SecretPolicy(),
    verdicts: Sequence[str] = (LIVE,),
) -> DataFrame:
    """Redact each secret in ``docs`` whose :func:`scan_secrets` verdict is in ``verdicts``.

    Overlapping secrets share one marker. Nothing else changes, and null text stays null.
    """
    text = F.col(ROW_COLUMN)["text"]
    to_redact = F.filter("secrets", lambda secret: secret["verdict"].isin(*verdicts))
    # With starts and ends sorted independently, text is kept where an end precedes the next start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(to_redact["end"]), 0).alias("start"),
        F.array_append(F.sort_array(to_redact["secret_start"]), F.length(text)).alias(
            "end"
        ),
    )
    retained_spans = F.filter(gaps, lambda span: span["start"] <= span["end"])
    redacted = F.when(
        F.size(to_redact) > 0,
        F.array_join(extract_substrings(text, retained_spans), REDACTED),
    )
    row = F.col(ROW_COLUMN).withField("text", redacted.otherwise(text))
    return unpack_row(
        _scan_documents(docs, owner, repository, policy).select(row.alias(ROW_COLUMN))
    )


def _scan_documents(
    docs: DataFrame, owner: str, repository: str, policy: SecretPolicy
) -> DataFrame:
    """Return each input row packed into a struct, along with its ``secrets``."""
    text = text_or_empty("text")
    has_match = reduce(
        operator.or_, [detector.finds_any(text) for detector in policy.detectors]
    )
    matched_docs = stage(
        docs.filter(has_match).select(
            pack_row(),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    findings = _classify_candidates(
        stage(_extract_candidates(matched_docs, policy)), policy
    )
    empty_secrets = F.array().cast(findings.schema["secrets"].dataType)
    return (
        matched_docs.join(findings, "row_no", "left")
        .select(ROW_COLUMN, F.coalesce("secrets", empty_secrets).alias("secrets"))
        .unionByName(
            docs.filter(~has_match).select(pack_row(), empty_secrets.alias("secrets"))
        )
    )


def _extract_candidates(matched_docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    """Return one row per match, with running-sum offsets and the secret replaced by its hash."""
    text = text_or_empty(F.col(ROW_COLUMN)["text"])
    detector_results = [
        F.struct(
            F.lit(detector_no).alias("detector_no"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            detector.matches(text).alias("matches"),
        )
        for detector_no, detector in enumerate(policy.detectors)
    ]
    match_window = Window.partitionBy("row_no", "detector_no").orderBy("match_no")
    secret = F.col("match.secret")
    length = F.col("match.length")
    return (
        matched_docs.select(
            "row_no", "owner", "repository", F.inline(F.array(*detector_results))
        )
        .select("*", F.posexplode("matches").alias("match_no", "match"))
        .drop("matches")
        .withColumn(
            "end", F.sum(F.col("match.gap") + length).over(match_window).cast("int")
        )
        .filter(F.length(secret) >= F.col("min_length"))
        .withColumn("start", F.col("end") - length)
        .withColumn("secret_start", F.col("end") - F.length(secret))
        .withColumns(
            {
                "secret_hash": F.sha2(secret, 256),
                "looks_live": policy.looks_live(secret),
            }
        )
        .drop("match", "match_no", "min_length")
    )


def _classify_candidates(candidates: DataFrame, policy: SecretPolicy) -> DataFrame:
    """Classify candidates using corpus-wide ownership counts and collect them per input row."""
    ownership = candidates.groupBy("secret_hash").agg(
        F.count_distinct(F.struct("owner")).alias("n_owners"),
        F.count_distinct(F.struct("owner", "repository")).alias("n_repositories"),
    )
    verdict = policy.verdict(
        F.col("n_owners"), F.col("n_repositories"), F.col("looks_live")
    )
    finding = F.struct(
        *("start", "detector_no", "kind", "end", "secret_start", "secret_hash"),
        *("n_owners", "n_repositories", verdict.alias("verdict")),
    )
    with_ownership = lookup(candidates, ownership, ["secret_hash"])
    return with_ownership.groupBy("row_no").agg(
        F.sort_array(F.collect_list(finding)).alias("secrets")
    )
