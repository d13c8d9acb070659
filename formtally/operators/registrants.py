"""Loading registrants from keyed forms into the ledger, and detecting duplicate registrations.

Rows with the same ``record_id`` are duplicates from retried loads. They are deduplicated after selecting the required
columns, which reduces the shuffle size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from formtally.functions.batches import batch_number
from formtally.functions.forms import address_key, email_key, person_key
from formtally.functions.values import (
    normalize_text,
    is_present,
    null_to_empty,
    null_to_false,
)
from formtally.layouts import ADDRESS_COLUMNS
from formtally.ledger_schema import LEDGER_TABLES
from formtally.operators.audit import column_violations
from formtally.operators.graphs import group_by_shared_keys, find_tree_roots
from formtally.operators.joins import (
    find_frequent_values,
    lookup_join,
    deduplicate_by_id,
    drop_uniform_groups,
)
from formtally.operators.ordered import (
    with_window_aggregates,
    max_aggregate,
    get_max_id,
    min_aggregate,
    assign_sequential_ids,
    total,
)
from formtally.operators.returns import with_batch_error
from formtally.runtime import materialize

ADDRESS_FIELDS = ["street1", "street2", "city", "state", "zipcode"]

# Registrant string columns map to the vendor column of the same name without underscores, except for these.
_VENDOR_COLUMN_NAMES = {
    "volunteer": "voulnteer",
    "mobile_area_code": "mobilephoneareacode",
}

# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def build_registrant_rows(
    records: DataFrame, batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map records to the registrant schema, returning valid rows and deduplicated rejected rows with a ``reason``.

    Valid rows are deduplicated later, in the shuffle that writes them. Only ids frequent enough to skew that shuffle
    are deduplicated here, in the same pass as the rejected records.
    """
    table = LEDGER_TABLES["registrant"]
    string_exprs = (
        f"{_VENDOR_COLUMN_NAMES.get(field.name, field.name.replace('_', ''))} AS {field.name}"
        for field in table.fields
        if field.type == "string"
    )
    registrants = with_batch_error(
        records.selectExpr("record_id AS id", "batch_id", *string_exprs), batches
    ).withColumns(
        {
            "batch_id": batch_number("batch_id"),
            "error_code": lit(None).cast("bigint"),
        }
    )
    reason = coalesce(concat(lit("batch_id:"), "reason"), column_violations(table))
    checked = registrants.select(*table.columns, reason.alias("reason"))
    is_valid = isnull("reason")
    is_hot_key = null_to_false(
        col("id").isin(find_frequent_values(records, "record_id"))
    )
    deduplicated = materialize(
        deduplicate_by_id(checked.where(~is_valid | is_hot_key), "id", is_valid)
    )
    valid_rows = checked.where(is_valid & ~is_hot_key).unionByName(
        deduplicated.where(is_valid)
    )
    return valid_rows.drop("reason"), deduplicated.where(~is_valid)


def extract_form_addresses(records: DataFrame) -> DataFrame:
    """Unpivot ``records`` to one row per non-empty address, replacing null fields with ''."""
    address_structs = (
        struct(
            lit(address_type).alias("address_type"),
            *(
                null_to_empty(column).alias(field)
                for column, field in zip(columns, ADDRESS_FIELDS)
            ),
        )
        for address_type, columns in ADDRESS_COLUMNS.items()
    )
    form_addresses = records.select(
        col("record_id").alias("registrant_id"), inline(array(*address_structs))
    )
    return form_addresses.where(concat(*ADDRESS_FIELDS) != "")


def build_new_addresses(form_addresses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the distinct form addresses missing from ``addresses``, with ids continuing from its maximum."""
    new_addresses = (
        form_addresses.select(*ADDRESS_FIELDS)
        .distinct()
        .join(addresses, ADDRESS_FIELDS, "left")
        .where("id IS NULL")
    )
    return assign_sequential_ids(
        new_addresses.select(*ADDRESS_FIELDS),
        ADDRESS_FIELDS,
        after=get_max_id(addresses, "id"),
    )


def build_new_address_links(
    form_addresses: DataFrame, addresses: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the distinct registrant-address links, with ids continuing from the maximum in ``links``."""
    matched = lookup_join(
        form_addresses,
        addresses.withColumnRenamed("id", "address_id"),
        ADDRESS_FIELDS,
        "inner",
    )
    new_links = matched.select("registrant_id", "address_type", "address_id").distinct()
    return assign_sequential_ids(
        new_links, ["registrant_id", "address_type"], after=get_max_id(links, "id")
    )


def join_link_addresses(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each link to its address fields."""
    address_lookup = addresses.selectExpr("id AS address_id", *ADDRESS_FIELDS)
    return lookup_join(links, address_lookup, ["address_id"], "inner").select(
        "registrant_id", "address_type", "address_id", *ADDRESS_FIELDS
    )


def find_duplicate_registrations(records: DataFrame) -> DataFrame:
    """Number the forms of each person who has several, flagging those with an earlier form in the same batch."""
    forms = records.select(
        "record_id",
        person_key().alias("person"),
        batch_number("batch_id").alias("batch"),
    )
    numbered = with_window_aggregates(
        drop_uniform_groups(forms, ["person"], "record_id").distinct(),
        group=["person"],
        order=["record_id"],
        before={"earlier": total(lit(1))},
        overall={"first_record_id": min_aggregate("record_id"), "forms": total(lit(1))},
    )
    duplicates = materialize(numbered.where("forms > 1").drop("person"))
    person_batch_keys = ["first_record_id", "batch"]
    first_in_batch = duplicates.groupBy(*person_batch_keys).agg(
        F.min("record_id").alias("first_in_batch")
    )
    return lookup_join(duplicates, first_in_batch, person_batch_keys).select(
        "record_id",
        "first_record_id",
        "forms",
        (col("earlier") + 1).alias("form_no"),
        null_to_false(col("first_in_batch") < col("record_id")).alias("same_batch"),
    )


def cluster_records(records: DataFrame) -> DataFrame:
    """Cluster records into connected components linked by a shared person key, licence or email."""
    identifiers = {
        "person": person_key(),
        "licence": normalize_text("license"),
        "email": email_key(),
    }
    keys = array(
        *(concat(lit(key_type[0]), value) for key_type, value in identifiers.items())
    )
    clusters = group_by_shared_keys(
        records.selectExpr("record_id AS id").distinct(),
        records.select(col("record_id").alias("id"), explode(keys).alias("key")),
    )
    return clusters.toDF("record_id", "cluster_id", "cluster_size")


def find_predecessors(records: DataFrame) -> DataFrame:
    """Link each record (``id``) to the person's latest earlier record (``parent``) at its previous address.

    Each record emits a current-address event and a previous-address event. Within each person and address, a running
    maximum over the current-address events gives the parent of each previous-address event, avoiding a self-join.
    """
    event_structs = (
        struct(
            address_key(columns[0], columns[-1]).alias("address"),
            lit(address_type == "current").alias("lives_there"),
        )
        for address_type, columns in ADDRESS_COLUMNS.items()
        if address_type != "mailing"
    )
    forms = records.select(
        "record_id", person_key().alias("person"), array(*event_structs).alias("events")
    )
    address_events = forms.select("record_id", "person", inline("events")).where(
        "address IS NOT NULL"
    )
    candidate_events = drop_uniform_groups(
        address_events, ["person", "address"], "lives_there"
    ).distinct()
    resident_record_id = when(col("lives_there"), col("record_id"))
    with_parent = with_window_aggregates(
        candidate_events,
        ["person", "address"],
        ["record_id", "lives_there"],
        {"parent": max_aggregate(resident_record_id)},
    )
    return with_parent.where("NOT lives_there AND parent IS NOT NULL").selectExpr(
        "record_id AS id", "parent", "person"
    )


def build_move_chains(records: DataFrame) -> DataFrame:
    """Trace each record that has a predecessor back to the first record in its chain of address changes."""
    chains = find_tree_roots(materialize(find_predecessors(records)), tree_key="person")
    zips = records.selectExpr("record_id AS origin", "currentzip").distinct()
    return lookup_join(chains, zips, ["origin"]).selectExpr(
        "id AS record_id",
        "parent AS predecessor_id",
        "origin AS origin_id",
        "steps AS moves",
        "currentzip AS origin_zip",
    )


def estimate_people_by_state(records: DataFrame) -> DataFrame:
    """Count forms and estimate distinct people per state; the grand total row merges the per-state HLL sketches."""
    forms = records.where(is_present("currentstate")).select(
        upper("currentstate").alias("state"), person_key().alias("person")
    )
    sketches = forms.groupBy("state").agg(
        count("person").alias("forms"),
        hll_sketch_agg("person", SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches.where("forms > 0")
        .rollup("state")
        .agg(
            F.sum("forms").alias("forms"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )
