"""Similarity join that finds all name pairs within edit distance two, avoiding all-pairs comparison in large groups.

If a name is split into any three segments, two edits leave at least one segment intact and near its original position
(the partition filter of Li et al., Pass-Join, 2011). Names are therefore hashed into *buckets*, one per segment they
could share, and are compared only within a bucket. Nearly all groups are small and form one bucket without splitting.

Buckets can be skewed, for example when thousands of names share a prefix. Similar names remain similar once their
shared segment is removed, so the remainder (``rest``) of each name in an oversized bucket is split again until every
bucket is small. This loses no matches, and a name of any length is compared with a bounded number of others per bucket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    when,
    zip_with,
)

from formtally.functions.forms import birth_date_key, composite_key
from formtally.functions.values import normalize_text, is_present
from formtally.operators.joins import fan_out_join, lookup_join, drop_uniform_groups
from formtally.runtime import materialize

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# A bucket with more distinct names than this is considered oversized.
MAX_BUCKET_SIZE = 32

# For each length difference (`surplus`), the rightward offsets at which a name may contain another's intact segment:
# the first segment at the start, the last at the end, and the middle one with at most one edit on either side.
_SEGMENT_OFFSETS = [
    tuple(
        (segment, shift)
        for segment, shifts in enumerate(([0], range(diff - 1, 2), [diff]))
        for shift in shifts
    )
    for diff in range(MAX_EDITS + 1)
]


def find_miskeyed_pairs(
    records: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs of records with the same ZIP and birth date whose names are one or two edits apart."""
    normalized = records.select(
        "record_id",
        composite_key(
            birth_date_key(), when(is_present("currentzip"), col("currentzip"))
        ).alias("group"),
        concat(normalize_text("firstname"), lit(" "), normalize_text("lastname")).alias(
            "name"
        ),
    )
    forms = materialize(drop_uniform_groups(normalized, ["group"], "name").distinct())
    name_pairs = materialize(
        find_similar_names(
            materialize(forms.select("group", "name").distinct()), max_bucket_size
        )
    )
    # Two common names produce many record pairs, so each join redistributes its rows before the fan-out.
    left_matches = materialize(fan_out_join(forms, name_pairs, ["group", "name"]))
    right_forms = forms.selectExpr("record_id AS other_id", "group", "name AS other")
    return fan_out_join(left_matches, right_forms, ["group", "other"]).selectExpr(
        "least(record_id, other_id) AS record_a",
        "greatest(record_id, other_id) AS record_b",
        "edits",
    )


def find_similar_names(
    names: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find unique (``name``, ``other``) pairs within two ``edits`` in each ``group``. Input rows must be distinct."""
    return reduce(
        DataFrame.union,
        map(_verify_candidate_pairs, build_candidate_buckets(names, max_bucket_size)),
    ).distinct()


def build_candidate_buckets(
    names: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> list[DataFrame]:
    """Assign names to candidate buckets: one DataFrame for small groups, then one per round of splitting large ones.

    ``is_own`` is true in the buckets of a name's own segments. In other buckets the name only probes for matches of
    equal or shorter length.
    """
    bucketed = names.selectExpr("group", "name", "xxhash64(group) AS bucket")
    counted = materialize(
        lookup_join(
            bucketed, _find_oversized_buckets(bucketed, max_bucket_size), ["bucket"]
        )
    )
    small = counted.where("count IS NULL")
    large = counted.where("count IS NOT NULL").select("group", "name")
    completed = [
        small.selectExpr("group", "name", "bucket", "true AS is_own", "name AS rest")
    ]
    pending = large.withColumn(
        "surplus", explode(sequence(lit(0), lit(MAX_EDITS)))
    ).selectExpr(
        "*",
        "xxhash64(group, length(name) - surplus) AS bucket",
        "surplus = 0 AS is_own",
        "name AS rest",
        "0 AS lead",
        "0 AS trail",
    )
    while True:
        entries = _split_buckets(pending)
        buckets_to_split = _find_buckets_to_split(
            entries.where("is_own"), max_bucket_size
        )
        if buckets_to_split.isEmpty():
            return [*completed, entries]
        completed.append(
            lookup_join(entries, buckets_to_split, ["bucket"], "left_anti")
        )
        pending = materialize(
            lookup_join(entries, buckets_to_split, ["bucket"], "inner")
        )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one bucket per segment offset, and remove that segment from ``rest``.

    Segment boundaries are spaced evenly between the bucket's common prefix (``lead``) and suffix (``trail``), since
    those characters do not distinguish its names.
    """
    offsets_sql = ", ".join(f"array{offsets}" for offsets in _SEGMENT_OFFSETS)
    sized = entries.withColumn("size", length("rest") - col("surplus")).where(
        "size >= 0"
    )
    exploded = sized.selectExpr(
        "*", f"inline(array({offsets_sql})[surplus]) AS (piece, shift)"
    )
    size = col("size")
    segment = col("piece")
    shift = col("shift")

    def segment_start(index: Column) -> Column:
        boundary = col("lead") + floor(
            (size - col("lead") - col("trail")) * index / NUM_SEGMENTS
        )
        return (
            when(index == 0, 0)
            .when(index == NUM_SEGMENTS, size)
            .otherwise(boundary)
            .cast("int")
            + shift
        )

    return exploded.withColumns(
        {"start": segment_start(segment), "stop": segment_start(segment + 1)}
    ).selectExpr(
        "group",
        "name",
        "surplus",
        "xxhash64(bucket, piece, substr(rest, start + 1, stop - start)) AS bucket",
        "is_own AND shift = 0 AS is_own",
        "left(rest, start) || substr(rest, stop + 1) AS rest",
    )


def _find_oversized_buckets(own_entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets whose name ``count`` is too high for all-pairs comparison."""
    return materialize(
        own_entries.groupBy("bucket").count().where(col("count") > max_bucket_size)
    )


def _find_buckets_to_split(own_entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets to split again, with the common prefix (``lead``) and suffix (``trail``) lengths of ``rest``.

    Names that differ only in two adjacent characters cannot be split further, and need not be: every pair matches.
    """
    oversized = _find_oversized_buckets(own_entries, max_bucket_size)
    if oversized.isEmpty():
        return oversized
    lengths = (
        lookup_join(own_entries, oversized, ["bucket"], "left_semi")
        .groupBy("bucket")
        .agg(
            _common_prefix_length(col("rest")).alias("lead"),
            _common_prefix_length(reverse("rest")).alias("trail"),
            F.min(length("rest")).alias("size"),
        )
    )
    return materialize(
        lengths.where(col("size") - col("lead") - col("trail") >= NUM_SEGMENTS).drop(
            "size"
        )
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute the common prefix length of a group's strings, which equals that of its minimum and maximum."""
    mismatches = zip_with(
        split(F.min(text), ""),
        split(F.max(text), ""),
        lambda left, right: left != right,
    )
    return (array_position(mismatches, True) - 1).cast("int")


def _verify_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Compare each bucket's ``is_own`` names with all its names, checking the shorter ``rest`` before the full name."""
    probes = entries.selectExpr(
        "bucket", "group AS other_group", "name AS other", "rest AS other_rest"
    )
    length_diff = length("other") - length("name")
    is_ordered = (length_diff > 0) | ((length_diff == 0) & (col("name") < col("other")))
    is_candidate = is_ordered & (levenshtein("rest", "other_rest", MAX_EDITS) >= 0)
    edits = when(
        is_candidate & (col("group") == col("other_group")),
        levenshtein("name", "other", MAX_EDITS),
    )
    # Force a sort-merge join: Spark's size estimate ignores the many entries per name and could trigger a broadcast.
    return (
        probes.join(
            entries.where("is_own")
            .select("bucket", "group", "name", "rest")
            .hint("merge"),
            "bucket",
        )
        .where(edits > 0)
        .select("group", "name", "other", edits.cast("bigint").alias("edits"))
    )
