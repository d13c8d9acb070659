"""Detect credentials and distinguish widely copied examples from owner-specific secrets, using only native Spark SQL."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    exists,
    inline_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from formtally.llm.frames import (
    attach,
    doc_key,
    let,
    prepare_for_skew_join,
    stored,
    text_or_empty,
)


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is capture group ``group`` of ``pattern`` and must end where the match ends. ``clues`` is a substring
    prefilter: texts that contain none of them are skipped.
    """

    name: str
    pattern: str
    group: int
    least_length: int
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Always reported: values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_SECRET_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 2, 12, (":", "=")),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18, ("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Reported only when classified as live: any long token that mixes digits, lowercase and uppercase letters.
OPAQUE_TOKEN_RULE = SecretRule(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    0,
    24,
)
SECRET_RULES = (*BASE_SECRET_RULES, OPAQUE_TOKEN_RULE)

# Common placeholders used instead of real credentials.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{6}"
)
MIN_DISTINCT_CHARACTERS = 5

REDACTION_MASK = "[REDACTED]"


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add ``secrets``, an array of findings sorted by ``start`` and then by rule order in ``SECRET_RULES``.

    Each finding has its ``kind``, the ``start`` and ``end`` of the match, and the ``secret_start`` where the secret
    itself begins, all as zero-based code point offsets. It also has ``n_owners`` and ``n_repositories``, counting those
    with the same secret anywhere in ``docs``, and a ``verdict``: 'example' if both counts reach their thresholds, else
    'placeholder' if it looks like a dummy value, else 'live'. Only hashes of secrets are aggregated and stored.

    Null or empty text yields an empty array. Null owners count as one owner, and an owner's null repositories as one
    repository. Duplicate rows get the same findings and do not affect counts. An existing ``secrets`` column is replaced.
    """
    ownership = struct(
        xxhash64(owner).alias("owner"), xxhash64(repository).alias("repository")
    )
    matches_df = stored(
        _matches(
            docs.select(
                doc_key(), ownership.alias("holder"), text_or_empty().alias("text")
            )
        )
    )

    repo_counts_df = (
        matches_df.where("long_enough")
        .select("hash", "holder.*")
        .distinct()
        .groupBy("hash", "owner")
        .count()
    )
    prevalence_df = repo_counts_df.groupBy("hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("made_up"), "placeholder")
        .otherwise("live")
    )

    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc", "kind").orderBy("number")
    )
    offsets_df = (
        matches_df.drop("holder")
        .distinct()
        .withColumn("end", end_offset)
        .where("long_enough")
    )
    classified_df = offsets_df.join(
        prepare_for_skew_join(prevalence_df), "hash"
    ).withColumn("verdict", verdict)
    finding = struct(
        (col("end") - col("length")).alias("start"),
        array_position(lit([rule.name for rule in SECRET_RULES]), col("kind")).alias(
            "precedence"
        ),
        "kind",
        (col("end") - col("secret_length")).alias("secret_start"),
        "end",
        "verdict",
        "n_owners",
        "n_repositories",
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("precedence")
    )
    reported_df = classified_df.where(
        (col("kind") != OPAQUE_TOKEN_RULE.name) | (col("verdict") == "live")
    )
    findings_df = stored(
        reported_df.groupBy("doc").agg(sorted_findings.alias("secrets"))
    )
    return attach(docs, findings_df).withColumn("secrets", coalesce("secrets", array()))


def redact_secrets() -> Column:
    """Return ``text`` with all ``secrets`` except examples replaced by ``REDACTION_MASK``. Null text stays null."""

    def mask_secrets(secrets: Column) -> Column:
        # With starts and ends sorted independently, unredacted text lies exactly between one end and the next start.
        starts = array_append(
            sort_array(secrets["secret_start"]), length("text").cast("bigint")
        )
        ends = array_prepend(sort_array(secrets["end"]), lit(0).cast("bigint"))
        gaps = zip_with(
            ends,
            starts,
            lambda end, start: struct(
                end.alias("after"), (start - end).alias("length")
            ),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == size(secrets))
        )

        def extract_segments(characters: Column) -> Column:
            return transform(
                valid_gaps,
                lambda gap: array_join(
                    F.slice(characters, gap["after"] + 1, gap["length"]), ""
                ),
            )

        return when(
            size(secrets) > 0,
            array_join(let(split("text", ""), extract_segments), REDACTION_MASK),
        ).otherwise(col("text"))

    return let(
        F.filter("secrets", lambda secret: secret["verdict"] != "example"), mask_secrets
    )


def _matches(texts_df: DataFrame) -> DataFrame:
    """Return one row per match. Short matches are kept because offsets are running sums of gap and match lengths."""
    match_arrays_df = texts_df.select(
        "doc", "holder", concat(*map(_find_rule_matches, SECRET_RULES)).alias("matches")
    )
    # With an inner explode, the optimizer would add a filter that scans each text a second time.
    matches_df = match_arrays_df.select("doc", "holder", inline_outer("matches")).where(
        "kind IS NOT NULL"
    )
    has_few_distinct_chars = (
        size(array_distinct(split("secret", ""))) < MIN_DISTINCT_CHARACTERS
    )
    return matches_df.withColumns(
        {
            "hash": unhex(sha2("secret", 256)),
            "secret_length": length("secret"),
            "made_up": has_few_distinct_chars
            | col("secret").rlike(PLACEHOLDER_PATTERN),
        }
    ).drop("secret")


def _find_rule_matches(kind: SecretRule) -> Column:
    def build_match_struct(pair: Column, index: Column) -> Column:
        secret = regexp_extract(pair["match"], kind.pattern, kind.group)
        return struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            secret.alias("secret"),
            (length(secret) >= kind.least_length).alias("long_enough"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(matches))
        pairs = zip_with(
            gaps,
            matches,
            lambda gap, match: struct(gap.alias("gap"), match.alias("match")),
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct))

    may_match = exists(
        lit(list(kind.clues)), lambda substring: contains("text", substring)
    )
    match_structs = let(
        regexp_extract_all("text", lit(kind.pattern), 0), annotate_matches
    )
    return coalesce(when(may_match, match_structs), array())
