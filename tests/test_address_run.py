from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from clerkwork.operators.addresses.eligibility import MoveRules, label_moves
from clerkwork.plans.address_run import (
    ARCHIVE_TABLE,
    CHANGE_LOG_TABLE,
    REJECTS_TABLE,
    UPDATED_TABLES,
    AddressInputs,
    apply_address_changes,
)
from clerkwork.sinks.tables import RunStore
from clerkwork.sources.catalog import SchemaMismatch
from tests.support.compare import assert_rows
from tests.support.faults import crash_before_publishing
from tests.support.members import (
    CHAPTERS,
    NEW_LABEL,
    OLD_LABEL,
    address,
    attrs,
    make_member,
    move,
)
from tests.support.tables import table, write_tables

RULES = MoveRules(export_date=date(2024, 1, 15), excluded_ids=["excluded"])
RUN_TS = datetime(2024, 3, 10, 2, 30)

# One test case per member ID: overrides for the member row, its address rows, and its move rows.
CASES = {
    "plain": ({}, [{}], [{}, {}]),
    "office": ({}, [{}, {"number": 2, "purpose": "office "}], [{}]),
    "family": ({}, [{}], [{"ncoa_mtype": "F"}]),
    "firm": ({"company_record": 1}, [{}], [{}]),
    "no_company": ({"company": None}, [{}], [{}]),
    "home": ({}, [{"purpose": "HOME"}], [{}]),
    "no_label": ({}, [{"full_address": None}], [{"ncoa_mtype": "F"}]),
    "two_mains": (
        {},
        [{}, {"number": 2}],
        [{}, {"number": 2, "ncoa_mtype": "F", "new_state": "NY"}],
    ),
    "conflict": ({}, [{}], [{}, {"new_add2": ""}]),
    "no_title": ({"title": None}, [{}], [{}]),
    "trade": ({"title": "exhibit only"}, [{}], [{}]),
    "edited": ({}, [{"last_updated": datetime(2024, 1, 15)}], [{}]),
    "excluded": ({}, [{}], [{}]),
}
MOVED_CASES = [
    "plain",
    "office",
    "family",
    "firm",
    "no_company",
    "home",
    "no_label",
    "two_mains",
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> AddressInputs:
    data_dir = write_tables(
        tmp_path_factory.mktemp("members"),
        members=[
            make_member(key, **overrides) for key, (overrides, _, _) in CASES.items()
        ],
        member_attrs=map(attrs, CASES),
        member_addresses=[
            address(key, **row) for key, (_, rows, _) in CASES.items() for row in rows
        ],
        address_moves=[
            move(key, **row) for key, (_, _, rows) in CASES.items() for row in rows
        ],
        products=CHAPTERS,
    )
    return AddressInputs.read(spark, data_dir)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, inputs) -> RunStore:
    store = RunStore(spark, str(tmp_path_factory.mktemp("runs")))
    apply_address_changes(inputs, store, RULES, RUN_TS)
    return store


def test_updates_address(store):
    expected = (
        "plain",
        1,
        "MAIN",
        "2 Fir",
        "",
        "Bath",
        "VA",
        "02139-0042",
        "US",
        NEW_LABEL,
        "",
        RUN_TS,
    )
    assert_rows(store.table("member_addresses").filter("id = 'plain'"), [expected])


def test_main_address_change_updates_member(store):
    updated_df = (
        store.table("members")
        .filter("updated_by = 'NCOA'")
        .select("id", "company", "company_sort", "chapter")
    )
    company_retained = [
        (key, "Acme", "ACME", "VA") for key in ("office", "family", "firm", "no_label")
    ]
    company_cleared = [
        ("plain", "", "", "VA"),
        ("no_company", "", "", "VA"),
        ("two_mains", "", "", ""),
    ]
    assert_rows(updated_df, company_retained + company_cleared)


def test_change_log_records_each_change(store):
    log_df = store.table(CHANGE_LOG_TABLE).select("id", "sub_type", "log_text")
    expected = [
        ("plain", "Change", f"MAIN, {OLD_LABEL} -> {NEW_LABEL}"),
        ("plain", "Delete", f"Nixie, MAIN, {OLD_LABEL}"),
        ("plain", "Change", "Name.Company: Acme -> "),
        ("no_label", "Change", None),
        ("no_label", "Delete", None),
    ]
    assert_rows(log_df.filter("id IN ('plain', 'no_label')"), expected)
    assert_rows(
        log_df.filter("log_text LIKE 'Name.Company%'").select("id"),
        [("plain",), ("two_mains",)],
    )


def test_moves_are_applied_consistently_across_outputs(store):
    moved_id_dfs = [
        store.table("member_addresses").filter("mail_code = ''").select("id"),
        store.table("address_moves").filter("status = 1").select("clientid"),
        store.table(ARCHIVE_TABLE).select("id"),
        store.table(CHANGE_LOG_TABLE).select("id"),
    ]
    for df in moved_id_dfs:
        assert_rows(df.distinct(), zip(MOVED_CASES))
    assert_rows(store.table(REJECTS_TABLE), [("conflict", 1, 2, 2, "conflict")])


def test_rerun_on_previous_output_is_idempotent(spark, tmp_path, inputs, store):
    rerun_store = RunStore(spark, str(tmp_path))
    apply_address_changes(inputs.after(store), rerun_store, RULES, datetime(2024, 4, 1))
    for name in UPDATED_TABLES:
        assert_rows(rerun_store.table(name), store.table(name).collect())
    assert (
        rerun_store.table(ARCHIVE_TABLE).isEmpty()
        and rerun_store.table(CHANGE_LOG_TABLE).isEmpty()
    )


def test_crashed_run_publishes_nothing_and_can_be_retried(
    spark, tmp_path, inputs, store
):
    retry_store = RunStore(spark, str(tmp_path))
    with crash_before_publishing("run=20240310023000"):
        apply_address_changes(inputs, retry_store, RULES, RUN_TS)
    assert retry_store.run_ids() == []
    for _ in range(2):
        apply_address_changes(inputs, retry_store, RULES, RUN_TS)
    for name in (*UPDATED_TABLES, ARCHIVE_TABLE, CHANGE_LOG_TABLE, REJECTS_TABLE):
        assert_rows(retry_store.history(name), store.table(name).collect())


def test_missing_input_column_raises_schema_mismatch(inputs):
    with pytest.raises(SchemaMismatch, match="members .* title is missing"):
        replace(inputs, members=inputs.members.drop("title"))


def test_exclusions_can_be_disabled(inputs):
    rules = MoveRules(date(2024, 1, 16), excluded_titles=(), excluded_title_prefixes=())
    ineligible_df = label_moves(inputs.address_moves, inputs.registry, rules).filter(
        "reason <> 'eligible'"
    )
    assert_rows(ineligible_df.select("clientid", "reason"), [("no_title", "title")])
