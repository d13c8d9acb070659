"""Jobs that load, match and analyse registrants from the keyed forms."""

from pyspark.sql import DataFrame, SparkSession

from formtally.ledger_schema import LEDGER_TABLES
from formtally.operators import matching, registrants, spelling
from formtally.operators.joins import lookup_join, fetch_full_rows
from formtally.runtime import materialize
from formtally.sources.tables import read_table
from formtally.workspace import Workspace

REGISTRANTS = "registrants/registrant"
ADDRESSES = "registrants/address"
ADDRESS_LINKS = "registrants/registrantaddress"
BEST_RECORDS = "registrants/best_records"
MATCH_RULES = "reports/match_rules"
REJECTED_REGISTRANTS = "quarantine/registrants"


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_records")


def load_registrants(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert keyed forms into the registrant table; quarantine those with an unknown batch or an overlong value."""
    workspace = Workspace(spark, data_dir, output_root)
    valid, rejected = registrants.build_registrant_rows(
        _read_records(spark, data_dir), workspace.ledger().batches
    )
    with workspace.tables.transaction() as txn:
        txn.upsert(REGISTRANTS, valid, "id", drop_copies=True)
        txn.replace(REJECTED_REGISTRANTS, rejected)
    return workspace.tables.read(REGISTRANTS)


def load_registrant_addresses(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Normalise the forms' current, mailing and previous addresses into an address table and a link table.

    Later runs on the same output root append only new forms and addresses, so assigned ids remain stable.
    """
    store = Workspace(spark, data_dir, output_root).tables
    address_table = LEDGER_TABLES["address"]
    link_table = LEDGER_TABLES["registrantaddress"]
    existing_links = store.read(ADDRESS_LINKS, link_table.ddl)
    form_addresses = registrants.extract_form_addresses(_read_records(spark, data_dir))
    unlinked = lookup_join(
        form_addresses, existing_links, ["registrant_id", "address_type"], "left_anti"
    )
    with store.transaction() as txn:
        new_addresses = registrants.build_new_addresses(
            unlinked, store.read(ADDRESSES, address_table.ddl)
        )
        txn.append(ADDRESSES, address_table.conform(new_addresses))
        new_links = registrants.build_new_address_links(
            unlinked, txn.read(ADDRESSES), existing_links
        )
        txn.append(ADDRESS_LINKS, link_table.conform(new_links))
    return registrants.join_link_addresses(
        store.read(ADDRESS_LINKS), store.read(ADDRESSES)
    )


def repeat_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registrations by the same person, since every duplicate is counted and billed."""
    return registrants.find_duplicate_registrations(_read_records(spark, data_dir))


def miskeyed_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registrations with the same ZIP and birth date whose names have an edit distance of 1 or 2."""
    return spelling.find_miskeyed_pairs(_read_records(spark, data_dir))


def registrant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster forms by registrant, using connected components over shared name and birth date, licence or email."""
    return registrants.cluster_records(_read_records(spark, data_dir))


def address_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace registrants through their previous addresses back to their earliest form."""
    return registrants.build_move_chains(_read_records(spark, data_dir))


def approx_registrants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct registrants, by state and overall."""
    return registrants.estimate_people_by_state(_read_records(spark, data_dir))


def match_registrants(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run entity resolution on forms with differing names, addresses and phones, and pick each person's best record.

    Returns every form with its registrant. The learned rules and each registrant's best record are stored.
    """
    records = _read_records(spark, data_dir)
    match_fields = matching.nullify_placeholder_licences(
        materialize(matching.build_match_fields(records))
    )
    evidence = materialize(matching.compute_key_evidence(match_fields))
    with Workspace(spark, data_dir, output_root).tables.transaction() as txn:
        txn.replace(MATCH_RULES, matching.score_rules(evidence))
        # Safe to collect: there is one row per rule, and the list of rules is fixed.
        accepted_rules = sorted(
            row.rule for row in txn.read(MATCH_RULES).where("accepted").collect()
        )
        links = materialize(matching.link_forms(match_fields, accepted_rules, evidence))
        matches = materialize(matching.with_best_record(links))
        best_ids = matches.where("is_best").select(
            "record_id", "registrant_id", "forms"
        )
        txn.replace(BEST_RECORDS, fetch_full_rows(records, best_ids, "record_id"))
    return matches
