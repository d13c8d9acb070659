"""DuckDB SQL equivalents of the migration and audit jobs. Surrogate keys are ordered by natural key, nulls first."""

_CONVERTED = """new_user AS (
    SELECT row_number() OVER (ORDER BY user_name NULLS FIRST, email NULLS FIRST) AS id, *
    FROM (SELECT DISTINCT contact_name AS user_name, email FROM legacy_contacts)),
billing AS (SELECT DISTINCT billing_address AS street1, city, state, zip AS zipcode FROM legacy_billables),
shipping AS (SELECT DISTINCT shipping_address AS street1, city, state, zip AS zipcode FROM legacy_clients),
new_address AS (
    SELECT row_number() OVER (
            ORDER BY origin, street1 NULLS FIRST, city NULLS FIRST, state NULLS FIRST, zipcode NULLS FIRST) AS id,
        origin, street1, NULL::VARCHAR AS street2, city, state, zipcode
    FROM (
        SELECT 'billing' AS origin, * FROM billing
        UNION ALL
        SELECT 'shipping', * FROM shipping ANTI JOIN billing USING (street1, city, state, zipcode))),
places AS (SELECT id AS address_id, street1, city, state, zipcode, zipcode AS zip FROM new_address),
new_contact AS (
    SELECT idcontacts AS id, u.id AS user_id, user_name, u.email, work_phone, cell_phone, fax, added_date, modified_date
    FROM legacy_contacts c JOIN new_user u ON user_name = contact_name AND u.email = c.email),
new_billable AS (
    SELECT idtable1 AS id, namesake.id AS contact_id, address_id, street1, city, state, zipcode,
        billable_org AS org_name, tax_status, b.added_date, b.modified_date
    FROM (SELECT *, billing_address AS street1 FROM legacy_billables) b
    JOIN places USING (street1, city, state, zip)
    JOIN new_contact own ON own.id = contacts_idcontacts
    JOIN new_contact namesake ON namesake.user_id = own.user_id),
new_project AS (
    SELECT idprojects AS id, namesake.id AS billable_id, p.* EXCLUDE (idprojects, clients_idclients, billable_idtable1)
    FROM legacy_projects p
    JOIN legacy_billables ON idtable1 = billable_idtable1
    JOIN (SELECT DISTINCT id, org_name FROM new_billable) namesake ON org_name = billable_org),
new_client AS (
    SELECT idclients AS id, project_id, address_id, street1, city, state, zipcode, org_name, added_date, modified_date
    FROM (SELECT *, shipping_address AS street1 FROM legacy_clients)
    JOIN places USING (street1, city, state, zip)
    JOIN (SELECT clients_idclients AS idclients, max(idprojects) AS project_id FROM legacy_projects GROUP BY 1)
        USING (idclients)),
links AS (
    SELECT client_id, link.contacts_idcontacts AS contact_id, link.contact_order
    FROM (SELECT idclients AS client_id, unnest(contact_links) AS link FROM legacy_clients)),
new_clientcontact AS (
    SELECT row_number() OVER (ORDER BY client_id, contact_id NULLS FIRST, contact_order NULLS FIRST) AS id, *
    FROM (SELECT DISTINCT * FROM links)),
new_type AS (SELECT * RENAME (idtypes AS id, projects_idprojects AS project_id) FROM legacy_types),
new_order AS (
    SELECT idorders AS id, projects_idprojects AS project_id, order_date, digital IS DISTINCT FROM 0 AS digital,
        bill_date, paid_date
    FROM legacy_orders),
new_part AS (
    SELECT idpieces AS id, orders_idorders AS order_id, types_idtypes AS form_type_id, rush IS DISTINCT FROM 0 AS rush,
        state, item_count, 0::BIGINT AS batch_count, COLUMNS('van|quad|vf_match|_files') IS DISTINCT FROM 0, extras
    FROM legacy_parts),
new_batch AS (
    SELECT idbatches AS id, parts_idparts AS part_id, NULL::BIGINT AS committee_id,
        * EXCLUDE (idbatches, parts_idparts, original_filename) RENAME (initial_item_count AS item_count)
    FROM legacy_batches)"""


def _union_over_converted(*selects: str) -> str:
    return f"WITH {_CONVERTED}\n" + "\nUNION ALL\n".join(selects)


USERS = _union_over_converted("SELECT * FROM new_user")
ADDRESSES = _union_over_converted("SELECT * FROM new_address")
CONTACTS = _union_over_converted("SELECT * FROM new_contact")
BILLABLES = _union_over_converted("SELECT * FROM new_billable")
PROJECTS = _union_over_converted("SELECT * FROM new_project")
CLIENTS = _union_over_converted("SELECT * FROM new_client")
CLIENT_CONTACTS = _union_over_converted("SELECT * FROM new_clientcontact")
TYPES = _union_over_converted("SELECT * FROM new_type")
ORDERS = _union_over_converted("SELECT * FROM new_order")
PARTS = _union_over_converted("SELECT * FROM new_part")
BATCHES = _union_over_converted("SELECT * FROM new_batch")

_LOADED_TABLES = "user address contact billable project client clientcontact type order part batch".split()
_EMPTY_TABLES = "committee committee_projects registrant registrantaddress".split()

LOAD_COUNTS = _union_over_converted(
    *(
        f"SELECT '{name}' AS table_name, count(*) AS rows_loaded, count(DISTINCT id) AS distinct_ids FROM new_{name}"
        for name in _LOADED_TABLES
    ),
    *(f"SELECT '{name}', 0, 0" for name in _EMPTY_TABLES),
)

_STAGED_TABLES = {
    name: f"legacy_{name}"
    for name in "contacts billables clients projects types orders parts batches".split()
}

STAGING_COUNTS = _union_over_converted(
    *(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS min_id,
    max(id) AS max_id FROM {source} AS staged(id)"""
        for name, source in (_STAGED_TABLES | {"clients_has_contacts": "links"}).items()
    )
)

DROPPED_ROWS = _union_over_converted(
    """SELECT 'contact' AS table_name, idcontacts AS legacy_id, 'no_identity' AS reason
    FROM legacy_contacts ANTI JOIN new_contact ON id = idcontacts""",
    """SELECT 'billable', idtable1,
        CASE WHEN contacts_idcontacts IN (SELECT id FROM new_contact) THEN 'no_address' ELSE 'no_contact' END
    FROM legacy_billables ANTI JOIN new_billable ON id = idtable1""",
    """SELECT 'project', idprojects, CASE WHEN billable_idtable1 IN (SELECT idtable1 FROM legacy_billables)
        THEN 'no_named_billable' ELSE 'no_billable' END
    FROM legacy_projects ANTI JOIN new_project ON id = idprojects""",
    """SELECT 'client', idclients,
        CASE WHEN (shipping_address || c.city || c.state || zip) IS NULL THEN 'no_address' ELSE 'no_project' END
    FROM legacy_clients c ANTI JOIN new_client ON id = idclients""",
)

DUPLICATE_KEYS = _union_over_converted(
    *(
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, min(id) AS row_id, count(*) AS copies
    FROM new_{name} GROUP BY {column} HAVING copies > 1"""
        for name, column in [
            ("contact", "user_id"),
            *((name, "id") for name in _LOADED_TABLES),
        ]
    )
)

_FOREIGN_KEYS = {
    "contact": {"user_id": "user"},
    "billable": {"contact_id": "contact", "address_id": "address"},
    "project": {"billable_id": "billable"},
    "client": {"project_id": "project", "address_id": "address"},
    "clientcontact": {"client_id": "client", "contact_id": "contact"},
    "type": {"project_id": "project"},
    "order": {"project_id": "project"},
    "part": {"order_id": "order", "form_type_id": "type"},
    "batch": {"part_id": "part"},
}

MISSING_REFERENCES = _union_over_converted(
    *(
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, child.{column} AS missing_id, count(*) AS orphan_rows
    FROM new_{name} child ANTI JOIN new_{parent} parent ON parent.id = child.{column}
    WHERE child.{column} IS NOT NULL GROUP BY ALL"""
        for name, foreign_keys in _FOREIGN_KEYS.items()
        for column, parent in foreign_keys.items()
    )
)

# Legacy table -> (required columns, text columns keyed by maximum length in code points).
_COLUMN_RULES = {
    "legacy_contacts": (
        "added_date modified_date",
        {255: "contact_name email work_phone cell_phone fax"},
    ),
    "legacy_billables": (
        "contacts_idcontacts billable_org tax_status added_date modified_date",
        {32: "zip", 255: "billable_org billing_address city state tax_status"},
    ),
    "legacy_clients": (
        "org_name added_date modified_date",
        {32: "zip", 255: "org_name shipping_address city state"},
    ),
    "legacy_projects": ("billable_idtable1 start_date added_date modified_date", {}),
    "legacy_types": (
        "projects_idprojects type_name cost_rate unit_cost",
        {255: "type_name"},
    ),
    "legacy_orders": ("projects_idprojects order_date", {}),
    "legacy_parts": (
        "orders_idorders types_idtypes state item_count",
        {2: "state", 255: "extras"},
    ),
    "legacy_batches": (
        "parts_idparts client_filename vendor_filename submission_date",
        {100: "client_filename", 255: "vendor_filename"},
    ),
}
_COLUMN_CHECKS = [
    *(
        (table, column, "required", f"{column} IS NULL")
        for table, (required, _) in _COLUMN_RULES.items()
        for column in required.split()
    ),
    *(
        (table, column, "length", f"length({column}) > {max_length}")
        for table, (_, length_limits) in _COLUMN_RULES.items()
        for max_length, columns in length_limits.items()
        for column in columns.split()
    ),
    ("legacy_batches", "idbatches", "negative", "row_id < 0"),
    (
        "legacy_clients",
        "contact_links",
        "required",
        "len([1 FOR link IN contact_links IF link.contacts_idcontacts IS NULL OR link.contact_order IS NULL]) > 0",
    ),
]

COLUMN_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, '{rule}' AS rule
    FROM {table} AS legacy(row_id) WHERE {condition}"""
    for table, column, rule, condition in _COLUMN_CHECKS
)
