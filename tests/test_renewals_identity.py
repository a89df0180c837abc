"""Hand-worked histories for renewals, chain roots, tenure and customer identity.

All names, policy numbers and vehicles below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from policyflow.operators import identity, renewals, tenure
from policyflow.plans import terms as T

D = dt.datetime

TERM_SCHEMA = (
    "row_id long, policy_no string, policy_start_date timestamp_ntz, policy_end_date timestamp_ntz, "
    "corrected_name string, corrected_chassis_no string, cleaned_new_branch_name string"
)


def history(spark, rows):
    return spark.createDataFrame(rows, TERM_SCHEMA)


def renewal_case(spark):
    terms = [
        ("P1", D(2019, 1, 1), D(2019, 12, 31)),
        ("P2", D(2020, 1, 1), D(2020, 12, 31)),
        ("P3", D(2021, 1, 6), D(2022, 1, 5)),
        ("P4", D(2022, 1, 10), D(2023, 1, 9)),
        ("P5", D(2023, 1, 9), D(2024, 1, 8)),
        ("P6", D(2024, 1, 7), D(2025, 1, 6)),
    ]
    rows = [(i + 1, p, s, e, "ann", "v1", "x") for i, (p, s, e) in enumerate(terms)]
    return history(spark, rows)


def by_id(df, *cols):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_renewal_flags_links_and_roots(spark):
    df = renewal_case(spark)
    status = by_id(T.renewal_status(df, D(2024, 6, 30)), "renewed_flag", "policy_renew_days_difference")
    assert status == {1: (1, 1), 2: (0, None), 3: (1, 5), 4: (1, 0), 5: (0, None), 6: (2, None)}
    links = by_id(T.renewal_links(df), "old_policy_no")
    assert links == {1: (None,), 2: ("P1",), 3: (None,), 4: ("P3",), 5: ("P4",), 6: (None,)}
    roots = by_id(T.renewal_chain_roots(df), "initial_policy_no")
    assert [roots[i][0] for i in range(1, 7)] == ["P1", "P1", "P3", "P3", "P3", "P6"]
    as_written = by_id(T.renewal_chain_roots_as_written(df), "initial_policy_no")
    assert [as_written[i][0] for i in range(1, 7)] == ["P1", "P1", "P3", "P1", "P1", "P6"]
    early = by_id(T.renewal_status(df, D(2019, 6, 30)), "renewed_flag")
    assert early[1] == (1,)


def test_linked_rows_are_successors_of_renewed_rows(spark):
    df = renewal_case(spark)
    status = by_id(T.renewal_status(df), "renewed_flag")
    links = by_id(T.renewal_links(df), "old_policy_no")
    ordered = sorted(status)
    renewed_successors = {ordered[i + 1] for i, rid in enumerate(ordered[:-1]) if status[rid][0] == 1}
    assert renewed_successors == {rid for rid, (old,) in links.items() if old is not None}


def test_chain_lengths(spark):
    chains = {r["first_row_id"]: (r["terms"], r["initial_policy_no"]) for r in T.renewal_chain_lengths(renewal_case(spark)).collect()}
    assert chains == {1: (2, "P1"), 3: (3, "P3"), 6: (1, "P6")}


def test_tenure(spark):
    df = renewal_case(spark)
    months = by_id(T.policy_tenure(df), "policy_tenure_month")
    assert [months[i][0] for i in range(1, 7)] == [11, 11, 12, 12, 12, 12]
    customers = identity.unify_customer_ids(df)
    yearly = {r["start_year"]: (r["cumulative_tenure_months"], r["customer_tenure"]) for r in tenure.yearly_coverage(customers).collect()}
    assert yearly == {2019: (11, 1.0), 2020: (22, 2.0), 2021: (34, 3.0), 2022: (46, 4.0), 2023: (58, 5.0), 2024: (70, 6.0)}
    flags = by_id(T.new_customer_flags(df), "new_customers")
    assert [flags[i][0] for i in range(1, 7)] == ["Yes", "No", "No", "No", "No", "No"]


def test_customer_identity(spark):
    df = history(
        spark,
        [
            (1, "A", D(2020, 1, 1), D(2020, 12, 31), "ann", "v1", "x"),
            (2, "B", D(2020, 1, 1), D(2021, 1, 31), "bob", "v1", "x"),
            (3, "C", D(2020, 1, 1), D(2021, 2, 28), "cy", "v1", "x"),
            (4, "D", D(2021, 2, 1), D(2022, 1, 31), "ann", "v1", "y"),
        ],
    )
    assigned = by_id(T.assign_customer_ids(df), "customer_id")
    assert assigned == {1: ("1000001",), 2: ("1000003",), 3: ("1000004",), 4: ("1000002",)}
    inherited = by_id(T.inherit_identity(df), "corrected_name", "customer_id")
    assert inherited == {1: ("ann", "1000001"), 2: ("ann", "1000001"), 3: ("bob", "1000003"), 4: ("ann", "1000002")}
    unified = by_id(T.unify_customer_ids(df), "customer_id")
    assert unified == {1: ("1000001",), 2: ("1000001",), 3: ("1000003",), 4: ("1000001",)}


def test_customer_ids_sort_whole_text(spark):
    df = history(
        spark,
        [(1, "A", D(2020, 1, 1), D(2021, 1, 1), "ab", "v1", "x"), (2, "B", D(2020, 1, 1), D(2021, 1, 1), "ab1", "v2", "x")],
    )
    ids = by_id(T.assign_customer_ids(df), "customer_id_base", "customer_id")
    assert ids == {2: ("ab1_x", "1000001"), 1: ("ab_x", "1000002")}


def test_customer_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, f"P{i}", D(2020, 1, 1), D(2021, 1, 1), f"name{i % 37}", f"v{i}", f"b{i % 5}") for i in range(500)]
    df = history(spark, rows)
    from policyflow.operators.ordering import dense_rank_values

    few = {r[0]: r[1] for r in dense_rank_values(df, "corrected_name", partitions=1).collect()}
    many = {r[0]: r[1] for r in dense_rank_values(df.repartition(13), "corrected_name", partitions=7).collect()}
    assert few == many
    assert sorted(few.values()) == list(range(1, 38))


def test_missing_dates_and_owners(spark):
    df = history(
        spark,
        [
            (1, "A", D(2020, 1, 1), D(2021, 1, 1), None, "v1", None),
            (2, "B", D(2021, 1, 3), None, "", "v1", None),
            (3, "C", None, D(2022, 1, 1), None, "v1", None),
        ],
    )
    status = by_id(renewals.add_renewal_status(df), "renewed_flag", "renewed_policy_date")
    assert status[1] == (1, D(2021, 1, 3))
    assert status[2] == (0, None)
    assert status[3] == (0, None)
