"""Migration of the legacy tables to the normalised ledger schema.

The new tables are joined on natural keys: contacts on name and email, addresses on their four fields, billables on
organisation name. Strings are compared exactly and null keys never match, so some rows are dropped, while duplicate
keys cause fan-out that grows quadratically with the number of rows sharing a key. The ``deduplicate_*`` conversions
therefore keep each row once, with its preferred match and the match count as ``copies``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from formtally.functions.values import first_true_condition, int_flag_to_bool
from formtally.ledger import Ledger
from formtally.operators.joins import fan_out_join, lookup_join
from formtally.operators.ordered import assign_sequential_ids
from formtally.operators.projects import get_current_projects
from formtally.runtime import materialize

USER_KEY_COLUMNS = ["user_name", "email"]
ADDRESS_COLUMNS = ["street1", "city", "state", "zipcode"]
PART_FLAGS = ("rush", "van", "quad", "vf_match", "destroy_files", "return_files")

# Maps each legacy table to its target ledger table and column renames.
RENAMES = {
    "contacts": ("contact", {"idcontacts": "id", "contact_name": "user_name"}),
    "billables": (
        "billable",
        {
            "idtable1": "id",
            "contacts_idcontacts": "contact_id",
            "billable_org": "org_name",
            "billing_address": "street1",
            "zip": "zipcode",
        },
    ),
    "clients": (
        "client",
        {"idclients": "id", "shipping_address": "street1", "zip": "zipcode"},
    ),
    "projects": ("project", {"idprojects": "id", "billable_idtable1": "billable_id"}),
    "types": ("type", {"idtypes": "id", "projects_idprojects": "project_id"}),
    "orders": ("order", {"idorders": "id", "projects_idprojects": "project_id"}),
    "parts": (
        "part",
        {
            "idpieces": "id",
            "orders_idorders": "order_id",
            "types_idtypes": "form_type_id",
        },
    ),
    "batches": (
        "batch",
        {
            "idbatches": "id",
            "parts_idparts": "part_id",
            "initial_item_count": "item_count",
        },
    ),
}

# Foreign keys that are copied unchanged. All others are resolved by a join, so they cannot be orphaned.
UNMATCHED_REFERENCES = (
    ("client", "project_id"),
    ("clientcontact", "client_id"),
    ("clientcontact", "contact_id"),
    ("type", "project_id"),
    ("order", "project_id"),
    ("part", "order_id"),
    ("part", "form_type_id"),
    ("batch", "part_id"),
)


def _rename_legacy_columns(legacy: Ledger, table: str) -> DataFrame:
    return getattr(legacy, table).withColumnsRenamed(RENAMES[table][1])


def _any_null(columns: list[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def contact_links(legacy_clients: DataFrame) -> DataFrame:
    """Explode each client's contact list into the legacy link table, keeping duplicates and nulls."""
    links = legacy_clients.selectExpr("idclients", "explode(contact_links) AS link")
    return links.selectExpr(
        "idclients AS clients_idclients",
        "link.contacts_idcontacts",
        "link.contact_order",
    )


def users(legacy: Ledger) -> DataFrame:
    """Build one user with a new id for each distinct name and email, including nulls."""
    return assign_sequential_ids(
        _rename_legacy_columns(legacy, "contacts").select(*USER_KEY_COLUMNS).distinct(),
        USER_KEY_COLUMNS,
    )


def addresses(legacy: Ledger, with_shipping: bool = True) -> DataFrame:
    """Assign new ids to the distinct billing addresses and, optionally, the shipping addresses not among them.

    Billing addresses are numbered first, so their ids do not depend on ``with_shipping``.
    """
    distinct_addresses = (
        _rename_legacy_columns(legacy, "billables")
        .select(lit("billing").alias("origin"), *ADDRESS_COLUMNS)
        .distinct()
    )
    if with_shipping:
        shipping = (
            _rename_legacy_columns(legacy, "clients")
            .select(lit("shipping").alias("origin"), *ADDRESS_COLUMNS)
            .distinct()
        )
        distinct_addresses = distinct_addresses.unionByName(
            shipping.join(distinct_addresses, ADDRESS_COLUMNS, "left_anti")
        )
    return assign_sequential_ids(
        distinct_addresses, ["origin", *ADDRESS_COLUMNS]
    ).selectExpr(
        "id", "origin", "street1", "string(NULL) AS street2", "city", "state", "zipcode"
    )


def with_user_id(df: DataFrame, user_table: DataFrame) -> DataFrame:
    """Add ``user_id`` with an inner join on name and email."""
    return lookup_join(
        df, user_table.withColumnRenamed("id", "user_id"), USER_KEY_COLUMNS, "inner"
    )


def with_address_id(df: DataFrame, address_table: DataFrame) -> DataFrame:
    """Add ``address_id`` with an inner join on the four address fields."""
    return lookup_join(
        df,
        address_table.select(col("id").alias("address_id"), *ADDRESS_COLUMNS),
        ADDRESS_COLUMNS,
        "inner",
    )


def convert_contacts(legacy: Ledger) -> DataFrame:
    """Convert the contacts that have both a name and an email."""
    return _rename_legacy_columns(legacy, "contacts").where(
        ~_any_null(USER_KEY_COLUMNS)
    )


def _get_valid_billables(legacy: Ledger) -> DataFrame:
    contact_keys = convert_contacts(legacy).select(
        col("id").alias("contact_id"), *USER_KEY_COLUMNS
    )
    return (
        _rename_legacy_columns(legacy, "billables")
        .where(~_any_null(ADDRESS_COLUMNS))
        .join(contact_keys, "contact_id")
    )


def billables(legacy: Ledger, address_table: DataFrame) -> DataFrame:
    """Convert billables with a complete address, with one row per contact matching their contact's name and email."""
    contact_keys = convert_contacts(legacy).select(
        col("id").alias("contact_id"), *USER_KEY_COLUMNS
    )
    return fan_out_join(
        with_address_id(_get_valid_billables(legacy).drop("contact_id"), address_table),
        contact_keys,
        USER_KEY_COLUMNS,
    )


def deduplicate_billables(legacy: Ledger) -> DataFrame:
    """Return each valid billable once, linked to the lowest-id matching contact, which retains the shared user."""
    contact_matches = (
        convert_contacts(legacy)
        .groupBy(*USER_KEY_COLUMNS)
        .agg(F.min("id").alias("contact_id"), count("*").alias("copies"))
    )
    return lookup_join(
        _get_valid_billables(legacy).drop("contact_id"),
        contact_matches,
        USER_KEY_COLUMNS,
        "inner",
    )


def _projects_with_payer_name(legacy: Ledger, how: str = "inner") -> DataFrame:
    payer_names = _rename_legacy_columns(legacy, "billables").selectExpr(
        "id AS billable_id", "org_name", "true AS has_billable"
    )
    return _rename_legacy_columns(legacy, "projects").join(
        payer_names, "billable_id", how
    )


def projects(legacy: Ledger) -> DataFrame:
    """Convert projects, with one row per migrated billable matching their billable's organisation name."""
    billable_keys = _get_valid_billables(legacy).selectExpr(
        "id AS billable_id", "org_name"
    )
    return fan_out_join(
        _projects_with_payer_name(legacy).drop("billable_id"),
        materialize(billable_keys),
        ["org_name"],
    )


def deduplicate_projects(legacy: Ledger) -> DataFrame:
    """Return each matched project once, with its own billable if migrated, else the lowest-id one of the same name."""
    valid_billables = _get_valid_billables(legacy)
    billable_matches = valid_billables.groupBy("org_name").agg(
        F.min("id").alias("first_namesake"), count("*").alias("copies")
    )
    return (
        lookup_join(
            _projects_with_payer_name(legacy), billable_matches, ["org_name"], "inner"
        )
        .join(
            valid_billables.selectExpr("id AS billable_id", "id AS own_payer"),
            "billable_id",
            "left",
        )
        .withColumn("billable_id", coalesce("own_payer", "first_namesake"))
    )


def _clients_with_project(legacy: Ledger) -> DataFrame:
    current_projects = get_current_projects(legacy).selectExpr(
        "client_id AS id", "project_id"
    )
    return (
        _rename_legacy_columns(legacy, "clients")
        .drop("contact_links")
        .join(current_projects, "id")
    )


def clients(legacy: Ledger) -> DataFrame:
    """Convert clients with a complete address and a project, linking each to its highest project id."""
    return _clients_with_project(legacy).where(
        ~_any_null([*ADDRESS_COLUMNS, "project_id"])
    )


def build_client_contacts(legacy: Ledger) -> DataFrame:
    """Build the distinct client-contact links with their contact order, without assigning ids."""
    return (
        contact_links(legacy.clients)
        .toDF("client_id", "contact_id", "contact_order")
        .distinct()
    )


def types(legacy: Ledger) -> DataFrame:
    """Convert all form types."""
    return _rename_legacy_columns(legacy, "types")


def orders(legacy: Ledger) -> DataFrame:
    """Convert all orders, mapping the ``digital`` flag to a boolean."""
    return _rename_legacy_columns(legacy, "orders").withColumn(
        "digital", int_flag_to_bool("digital")
    )


def parts(legacy: Ledger) -> DataFrame:
    """Convert all parts, mapping the six flags to booleans and initialising ``batch_count`` to 0."""
    flags = {flag: int_flag_to_bool(flag) for flag in PART_FLAGS}
    return _rename_legacy_columns(legacy, "parts").withColumns(
        flags | {"batch_count": lit(0).cast("bigint")}
    )


def batches(legacy: Ledger) -> DataFrame:
    """Convert all batches, setting ``committee_id`` to null."""
    return _rename_legacy_columns(legacy, "batches").withColumn(
        "committee_id", lit(None).cast("bigint")
    )


def convert_legacy_tables(legacy: Ledger) -> dict[str, DataFrame]:
    """Return the converted tables that retain legacy ids or links, before any new ids are assigned."""
    return {
        "contact": convert_contacts(legacy),
        "billable": deduplicate_billables(legacy),
        "project": deduplicate_projects(legacy),
        "client": clients(legacy),
        "clientcontact": build_client_contacts(legacy),
        "type": types(legacy),
        "order": orders(legacy),
        "part": parts(legacy),
        "batch": batches(legacy),
    }


def as_working_ledger(read_table: Callable[[str], DataFrame]) -> Ledger:
    """Expose the normalised tables under their legacy column names, so that billing can run on either schema.

    A normalised client references a single project, so this view only includes projects referenced by a client.
    """

    def read_legacy_view(name: str) -> DataFrame:
        if name == "projects":
            return read_table("client").selectExpr(
                "project_id AS idprojects", "id AS clients_idclients"
            )
        table, renames = RENAMES[name]
        return read_table(table).withColumnsRenamed(
            {new: old for old, new in renames.items()}
        )

    return Ledger(read_legacy_view)


def find_dropped_rows(legacy: Ledger) -> DataFrame:
    """Return the legacy rows dropped by the migration, each with the first applicable reason."""
    valid_contacts = convert_contacts(legacy).selectExpr(
        "id AS contact_id", "true AS has_contact"
    )
    valid_org_names = (
        _get_valid_billables(legacy)
        .select("org_name")
        .distinct()
        .withColumn("has_namesake", lit(True))
    )
    project_payers = _projects_with_payer_name(legacy, "left").select(
        "id", "org_name", "has_billable"
    )
    no_address = _any_null(ADDRESS_COLUMNS)
    checks_by_table = {
        "contact": (
            _rename_legacy_columns(legacy, "contacts"),
            {"no_identity": _any_null(USER_KEY_COLUMNS)},
        ),
        "billable": (
            _rename_legacy_columns(legacy, "billables").join(
                valid_contacts, "contact_id", "left"
            ),
            {"no_contact": isnull("has_contact"), "no_address": no_address},
        ),
        "project": (
            lookup_join(project_payers, valid_org_names, ["org_name"]),
            {
                "no_billable": isnull("has_billable"),
                "no_named_billable": isnull("has_namesake"),
            },
        ),
        "client": (
            _clients_with_project(legacy),
            {"no_address": no_address, "no_project": isnull("project_id")},
        ),
    }
    check_results = (
        df.select(lit(table), "id", first_true_condition(reasons))
        for table, (df, reasons) in checks_by_table.items()
    )
    return (
        reduce(DataFrame.union, check_results)
        .toDF("table_name", "legacy_id", "reason")
        .where("reason IS NOT NULL")
    )
