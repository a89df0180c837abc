"""Renewal and tenure facts for every consolidated term, in one job.

Order of work: customer numbering, reissue inheritance, unification per
(vehicle, owner), renewal flag and details, previous policy, chain root,
term length and years, yearly coverage with cumulative tenure (joined back
by customer and start year), first policy year and new-business flags.

``reset_on_lapse=False`` reproduces chain roots that are fixed at a history's
first renewal.  Empty input gives an empty result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators import identity, renewals, tenure
from policyflow.operators.renewals import DEFAULT_AS_OF
from policyflow.session import temporary_tables


def renewals_and_tenure(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, reset_on_lapse: bool = True) -> DataFrame:
    df = identity.unify_customer_ids(terms).withColumnRenamed("customer_id_base", "customer_id_Base")
    df = renewals.add_history_links(df)
    df = renewals.add_renewal_status(df, as_of)
    df = renewals.add_old_policy(df)
    df = renewals.add_chain_roots(df) if reset_on_lapse else renewals.add_chain_roots_as_written(df)
    df = tenure.add_policy_tenure(df)
    yearly = tenure.yearly_coverage(df).select(
        "customer_id", "start_year", "cumulative_tenure_months", "tenure_decimal", "customer_tenure"
    )
    df = df.join(yearly, ["customer_id", "start_year"], "left")
    df = tenure.add_new_customer_flags(df).withColumnRenamed("new_customers", "New Customers")
    facts = [
        "customer_id_Base",
        "customer_id",
        "renewed_flag",
        "renewed_policy_date",
        "policy_renew_days_difference",
        "old_policy_no",
        "initial_policy_no",
        "policy_tenure_month",
        "policy_tenure",
        "start_year",
        "end_year",
        "cumulative_tenure_months",
        "tenure_decimal",
        "customer_tenure",
        "firstyearpolicy",
        "new_customer",
        "New Customers",
    ]
    return df.select(*[c for c in terms.columns if c not in facts], *facts)


def write_renewals_and_tenure(terms: DataFrame, target: str, as_of: dt.datetime = DEFAULT_AS_OF) -> bool:
    """Replace ``target`` with the renewal and tenure table; writes nothing for empty input."""
    if terms.isEmpty():
        return False
    with temporary_tables(terms.sparkSession):
        renewals_and_tenure(terms, as_of).write.mode("overwrite").parquet(target)
    return True
