"""Record linkage that learns which combinations of fields identify a person.

Forms with a licence number serve as labelled examples. A *rule* is a combination of fields, and its precision is the
fraction of its shared keys whose labelled forms all have the same licence. Sufficiently precise rules are then applied
to all forms, labelled or not. Both steps only group by key and never generate candidate pairs, so block sizes need
no cap and the cost is linear in the number of forms.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from formtally.functions.forms import birth_date_key, email_key, full_phone
from formtally.functions.values import normalize_text, is_yes, null_to_empty
from formtally.layouts import PHONE_COLUMNS, VENDOR_COLUMNS
from formtally.operators.graphs import group_by_shared_keys
from formtally.operators.joins import repartition_with_salt, lookup_join
from formtally.runtime import materialize

MIN_PRECISION = 0.95

# Size, in 64-bit words, of the bitset that flags forms with a conflicting key (one seen with different licences).
BITSET_WORDS = 1 << 18

# Rules combine these fields because each can be shared by coincidence or within a household.
_FIELDS = ("first", "last", "birth", "street", "phone", "email")
RULES = (
    ("phone",),
    ("email",),
    *combinations(_FIELDS, 2),
    ("first", "last", "birth"),
    ("first", "last", "zip"),
    ("first", "last", "street"),
    ("first", "birth", "zip"),
    ("last", "birth", "zip"),
    ("initial", "last", "birth"),
)

# Every rule includes at least one of these fields.
_ANCHOR_FIELDS = ("phone", "email", "street", "birth", "last")

# A person's forms are ranked by legibility, then completeness, then recency.
_RECORD_RANK_TYPE = "struct<legible: boolean, filled_cells: int, record_id: bigint>"


def _normalize_chars(allowed_chars: str, column: Column | str) -> Column:
    return regexp_replace(lower(column), f"[^{allowed_chars}]", "")


def _full_phone_number(area_code: str, number: str) -> Column:
    """Return the full phone number's digits, or null if either part is missing, as neither is identifying alone."""
    has_both = col(area_code).rlike("[0-9]") & col(number).rlike("[0-9]")
    return when(has_both, _normalize_chars("0-9", full_phone(area_code, number)))


def build_match_fields(records: DataFrame) -> DataFrame:
    """Return each form's ranking key (``merit``), hashed ``licence`` and hashed field values as ``<field>_<n>``.

    A field can have two values, such as a current and a previous name, and a match may use either. A licence with no
    digits, such as 'none', is treated as null. Duplicate forms are retained and have the same ``fingerprint``.
    """
    letters, digits = r"\p{L}", "0-9"
    first_name = _normalize_chars(letters, "firstname")
    variants = {
        "first": [first_name],
        "initial": [left(first_name, lit(1))],
        "last": [
            _normalize_chars(letters, column) for column in ("lastname", "previousname")
        ],
        "birth": [birth_date_key()],
        "street": [
            _normalize_chars(letters + digits, column)
            for column in ("currentstreetaddress1", "previousstreetaddress1")
        ],
        "zip": [left(trim(column), lit(5)) for column in ("currentzip", "previouszip")],
        "phone": [_full_phone_number(*columns) for columns in PHONE_COLUMNS.values()],
        "email": [email_key()],
    }
    values = {
        f"{field}_{n}": value
        for field in variants
        for n, value in enumerate(variants[field])
    }
    values["licence"] = when(col("license").rlike("[0-9]"), normalize_text("license"))
    non_empty_count = expr(
        " + ".join(f"if({column} != '', 1, 0)" for column in VENDOR_COLUMNS)
    )
    hashed = records.select(
        col("record_id").alias("id"),
        struct(~is_yes("badimage"), non_empty_count, "record_id")
        .cast(_RECORD_RANK_TYPE)
        .alias("merit"),
        *(xxhash64(null_to_empty(value)).alias(name) for name, value in values.items()),
    )
    nullable_hashes = {name: nullif(name, xxhash64(lit(""))) for name in values}
    return hashed.withColumn("fingerprint", F.hash(*values)).withColumns(
        nullable_hashes
    )


def nullify_placeholder_licences(match_fields: DataFrame) -> DataFrame:
    """Nullify licences shared by unrelated people, whose forms differ in all of initial, last name and birth date."""
    mismatches = [
        F.min(name) < F.max(name) for name in ("initial_0", "last_0", "birth_0")
    ]
    licences = (
        match_fields.where("licence IS NOT NULL")
        .groupBy("licence")
        .agg(reduce(and_, mismatches).alias("is_placeholder"))
    )
    flagged = lookup_join(
        match_fields, materialize(licences.where("is_placeholder")), ["licence"]
    )
    return flagged.withColumn(
        "licence", when(isnull("is_placeholder"), col("licence"))
    ).drop("is_placeholder")


def build_match_keys(
    match_fields: DataFrame, rules: Iterable[int], *passthrough_columns: str
) -> DataFrame:
    """Return one row per form, ``rule`` (an index into RULES) and ``key`` (a hashed combination of field values)."""
    key_exprs, rule_indices = [], []
    for rule in rules:
        for columns in product(
            *(_get_field_columns(match_fields, field) for field in RULES[rule])
        ):
            all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
            key_exprs.append(
                f"if({all_not_null}, xxhash64({rule}, {', '.join(columns)}), NULL)"
            )
            rule_indices.append(rule)
    key_array = expr(f"array({', '.join(key_exprs)})").cast("array<bigint>")
    exploded = match_fields.select(
        "id", "licence", *passthrough_columns, posexplode(key_array).alias("at", "key")
    ).where("key IS NOT NULL")
    with_rule = exploded.withColumn(
        "rule", lit(rule_indices).cast("array<int>")[col("at")]
    )
    return with_rule.select("id", "licence", "rule", "key", *passthrough_columns)


def compute_key_evidence(match_fields: DataFrame) -> DataFrame:
    """Return the keys shared by multiple labelled forms, and whether those forms all ``agree`` on the licence.

    Forms that share a key also share each of its fields. Each form is therefore shuffled once per anchor field value,
    and its far more numerous keys are generated and aggregated within the partition.
    """
    labelled = match_fields.where("licence IS NOT NULL")
    partials = materialize(
        reduce(
            DataFrame.union,
            (_compute_anchor_evidence(labelled, anchor) for anchor in _ANCHOR_FIELDS),
        )
    )
    merged = (
        partials.where("ends IS NOT NULL")
        .select("rule", "key", "ends.*")
        .groupBy("rule", "key")
        .agg(
            expr("min(min_id) < max(max_id) AS shared"),
            expr("min(min_licence) = max(max_licence) AS agree"),
        )
    )
    return (
        partials.where("ends IS NULL")
        .drop("ends")
        .unionByName(merged.where("shared").drop("shared"))
    )


def score_rules(evidence: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Compute each rule's precision and ``accepted`` flag. Laplace smoothing keeps small samples from qualifying."""
    rule_names = lit(["+".join(fields) for fields in RULES])
    precision = (count_if("agree") + 1) / (count("*") + 2)
    return evidence.groupBy("rule").agg(
        rule_names[col("rule")].alias("fields"),
        count("*").alias("examples"),
        precision.alias("precision"),
        (precision >= min_precision).alias("accepted"),
    )


def link_forms(
    match_fields: DataFrame, accepted_rules: Iterable[int], evidence: DataFrame
) -> DataFrame:
    """Group forms by licence and by the accepted rules' keys, excluding keys seen with conflicting licences.

    A rule whose fields are a superset of another accepted rule's adds no matches unless the broader rule's key is
    conflicting. Its keys are therefore generated only for forms that have a conflicting key.
    """
    rules = list(accepted_rules)
    narrow_rules = [
        rule
        for rule in rules
        if any(set(RULES[other]) < set(RULES[rule]) for other in rules)
    ]
    broad_rules = [rule for rule in rules if rule not in narrow_rules]

    def build_fallback_keys(ids: DataFrame) -> DataFrame:
        return build_match_keys(_prefilter_by_ids(match_fields, ids), narrow_rules)

    keys = (
        build_match_keys(match_fields, broad_rules)
        .select("id", "key")
        .union(match_fields.select("id", "licence"))
    )
    conflicting_keys = materialize(
        evidence.where(~col("agree") & col("rule").isin(rules)).select("key")
    )
    forms = (
        match_fields.select("id", "merit", "fingerprint").distinct().drop("fingerprint")
    )
    groups = group_by_shared_keys(
        forms, keys, conflicting_keys, build_fallback_keys if narrow_rules else None
    )
    return groups.toDF("record_id", "merit", "registrant_id", "forms")


def with_best_record(linked_forms: DataFrame) -> DataFrame:
    """Replace each linked form's ``merit`` with its registrant's ``best_record_id`` and an ``is_best`` flag."""
    best_records = linked_forms.groupBy("registrant_id").agg(
        F.max("merit")["record_id"].alias("best_record_id")
    )
    return lookup_join(
        linked_forms.drop("merit"), best_records, ["registrant_id"], "inner"
    ).selectExpr(
        "record_id",
        "registrant_id",
        "forms",
        "best_record_id",
        "record_id = best_record_id AS is_best",
    )


def _get_field_columns(match_fields: DataFrame, *field_names: str) -> list[str]:
    return [
        column
        for column in match_fields.columns
        if column.rpartition("_")[0] in field_names
    ]


def _compute_anchor_evidence(labelled: DataFrame, anchor: str) -> DataFrame:
    """Compute evidence for rules whose first anchor is ``anchor``. Hot values yield partial aggregates in ``ends``."""
    rules = [
        rule
        for rule, fields in enumerate(RULES)
        if next(field for field in _ANCHOR_FIELDS if field in fields) == anchor
    ]
    other_columns = _get_field_columns(
        labelled, *(field for rule in rules for field in RULES[rule] if field != anchor)
    )
    anchor_column = f"{anchor}_0"
    forms = labelled.select(
        "id",
        "licence",
        explode(array(*_get_field_columns(labelled, anchor))).alias(anchor_column),
        *other_columns,
    )
    keys = build_match_keys(
        repartition_with_salt(forms.where(isnotnull(anchor_column)), anchor_column),
        rules,
        anchor_column,
        "salt",
    )
    agg_exprs = {
        f"{func}_{column}": f"{func}({column})"
        for column in ("id", "licence")
        for func in ("min", "max")
    }
    partials = keys.groupBy(anchor_column, "salt", "rule", "key").agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return partials.where("min_id < max_id OR salt IS NOT NULL").select(
        "rule",
        "key",
        expr("min_licence = max_licence AS agree"),
        when(isnotnull("salt"), struct(*agg_exprs)).alias("ends"),
    )


def _prefilter_by_ids(match_fields: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter forms to ``ids``, allowing false positives. A fixed-size broadcast bitset avoids shuffling the forms."""
    word_index = pmod(xxhash64("id"), lit(BITSET_WORDS))
    bit_index = "pmod(hash(id), 64)"
    bitset = ids.groupBy(word_index.alias("word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits")
    )
    joined = match_fields.withColumn("word", word_index).join(
        broadcast(materialize(bitset)), "word"
    )
    return joined.where(f"bit_get(bits, {bit_index}) = 1").select(*match_fields.columns)
