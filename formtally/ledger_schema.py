"""Schemas for the 15 normalised ledger tables, including the constraints enforced by the audits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``width`` is the maximum length in code points. For a foreign key, ``references`` names the table whose ``id``
    the column refers to.
    """

    name: str
    type: str
    required: bool = False
    width: int | None = None
    references: str | None = None
    non_negative: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema with primary key ``id`` and optional unique constraints."""

    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each foreign key column to the table it references."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            )
        )


def _fields(data_type: str, *names: str, **constraints) -> tuple[Field, ...]:
    return tuple(Field(name, data_type, **constraints) for name in names)


def _text_fields(
    width: int | None, *names: str, required: bool = False
) -> tuple[Field, ...]:
    return _fields("string", *names, width=width, required=required)


def _foreign_key_field(
    name: str, referenced_table: str, required: bool = True
) -> Field:
    return Field(name, "bigint", required=required, references=referenced_table)


_ID_FIELD = Field("id", "bigint", required=True)
_AUDIT_DATE_FIELDS = _fields("date", "added_date", "modified_date", required=True)

# Tables are in dependency order: each is listed after the tables it references.
LEDGER_TABLES = {
    "user": Table((_ID_FIELD, *_text_fields(255, "user_name", "email"))),
    "address": Table(
        (
            _ID_FIELD,
            *_text_fields(255, "street1", "street2", "city", "state"),
            *_text_fields(32, "zipcode"),
        )
    ),
    "committee": Table((_ID_FIELD, *_text_fields(255, "name", required=True))),
    "contact": Table(
        (
            _ID_FIELD,
            _foreign_key_field("user_id", "user"),
            *_text_fields(255, "work_phone", "cell_phone", "fax"),
            *_AUDIT_DATE_FIELDS,
        ),
        unique=(("user_id",),),
    ),
    "billable": Table(
        (
            _ID_FIELD,
            _foreign_key_field("contact_id", "contact"),
            _foreign_key_field("address_id", "address"),
            *_text_fields(255, "org_name", "tax_status", required=True),
            *_AUDIT_DATE_FIELDS,
        )
    ),
    "project": Table(
        (
            _ID_FIELD,
            _foreign_key_field("billable_id", "billable"),
            Field("start_date", "date", required=True),
            Field("end_date", "date"),
            *_fields("bigint", "order_frequency", "estimated_item_count"),
            Field("notes", "string"),
            *_AUDIT_DATE_FIELDS,
            Field("invoice_date", "date"),
        )
    ),
    "client": Table(
        (
            _ID_FIELD,
            _foreign_key_field("project_id", "project"),
            _foreign_key_field("address_id", "address"),
            *_text_fields(255, "org_name", required=True),
            *_fields("timestamp", "added_date", "modified_date", required=True),
        )
    ),
    "type": Table(
        (
            _ID_FIELD,
            _foreign_key_field("project_id", "project"),
            *_text_fields(255, "type_name", required=True),
            Field("field_notes", "string"),
            Field("cost_rate", "decimal(4,2)", required=True),
            Field("unit_cost", "decimal(5,3)", required=True),
        )
    ),
    "order": Table(
        (
            _ID_FIELD,
            _foreign_key_field("project_id", "project"),
            Field("order_date", "date", required=True),
            Field("digital", "boolean", required=True),
            *_fields("date", "bill_date", "paid_date"),
        )
    ),
    "committee_projects": Table(
        (
            _ID_FIELD,
            _foreign_key_field("committee_id", "committee"),
            _foreign_key_field("project_id", "project"),
        ),
        unique=(("committee_id", "project_id"),),
    ),
    "clientcontact": Table(
        (
            _ID_FIELD,
            _foreign_key_field("client_id", "client"),
            _foreign_key_field("contact_id", "contact"),
            Field("contact_order", "bigint", required=True),
        )
    ),
    "part": Table(
        (
            _ID_FIELD,
            _foreign_key_field("order_id", "order"),
            _foreign_key_field("form_type_id", "type"),
            Field("rush", "boolean", required=True),
            *_text_fields(2, "state", required=True),
            *_fields("bigint", "item_count", "batch_count", required=True),
            *_fields(
                "boolean",
                "van",
                "quad",
                "vf_match",
                "destroy_files",
                "return_files",
                required=True,
            ),
            *_text_fields(255, "extras"),
        )
    ),
    "batch": Table(
        (
            Field("id", "bigint", required=True, non_negative=True),
            _foreign_key_field("part_id", "part"),
            _foreign_key_field("committee_id", "committee", required=False),
            *_text_fields(100, "client_filename", required=True),
            *_text_fields(255, "vendor_filename", required=True),
            *_fields("bigint", "item_count", "final_item_count"),
            Field("submission_date", "date", required=True),
            *_fields("date", "processed_date", "return_date"),
        )
    ),
    "registrant": Table(
        (
            _ID_FIELD,
            _foreign_key_field("batch_id", "batch"),
            *_text_fields(255, "citizenship"),
            *_text_fields(10, "age"),
            *_text_fields(2, "dob_mm", "dob_dd"),
            *_text_fields(4, "dob_yy"),
            *_text_fields(255, "first_name", "middle_name", "last_name"),
            *_text_fields(64, "suffix"),
            *_text_fields(16, "home_area_code"),
            *_text_fields(32, "home_phone"),
            *_text_fields(255, "race", "party"),
            *_text_fields(64, "gender"),
            *_text_fields(2, "date_signed_mm", "date_signed_dd"),
            *_text_fields(4, "date_signed_yy"),
            *_text_fields(16, "mobile_area_code"),
            *_text_fields(32, "mobile_phone"),
            *_text_fields(255, "email_address", "volunteer", "previous_name"),
            *_text_fields(32, "bad_image"),
            Field("error_code", "bigint"),
        )
    ),
    "registrantaddress": Table(
        (
            _ID_FIELD,
            _foreign_key_field("registrant_id", "registrant"),
            _foreign_key_field("address_id", "address"),
            *_text_fields(20, "address_type", required=True),
        )
    ),
}


def get_ledger_field(table_name: str, column_name: str) -> Field:
    """Return the field definition for a ledger column."""
    return next(
        field for field in LEDGER_TABLES[table_name].fields if field.name == column_name
    )
