"""How likely each term is to be renewed, learned from terms that ended earlier.

The model is a logistic regression over yes-or-no facts known when a term ends:
how often its history was renewed before, how long it ran, and which of the details
that link a renewal to it are missing or damaged.  Terms with equal facts are
counted together before training, so its cost doesn't grow with the table.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.dates import elapsed_days
from policyflow.functions.text import chassis_part, engine_part
from policyflow.operators.renewals import DEFAULT_AS_OF, HISTORY_KEYS, OPEN, RENEWED, TERM_ORDER, add_renewal_status
from policyflow.operators.segmented import running_count
from policyflow.plans.terms import UPCOMING_DAYS, histories
from policyflow.session import materialize

TRAINED_UNTIL = dt.datetime(2023, 7, 1)
HOLDOUT, UPCOMING, TRAINING = "holdout", "upcoming", "training"
# A whole chassis number.
CHASSIS_LENGTH = 17
YEAR = (360, 370)


def known_facts() -> list[Column]:
    """Facts about a term that hold when it ends. None looks at later terms.

    A term's predecessors began before it; if it has no start, or one after its end, they may be too late to count.
    """
    days = elapsed_days("policy_start_date", "policy_end_date")
    chassis, engine = chassis_part(F.col("corrected_chassis_no")), engine_part(F.col("corrected_chassis_no"))
    in_time = F.col("policy_start_date") <= F.col("policy_end_date")
    facts = [in_time & (F.col("earlier_renewals") >= n) for n in (1, 2, 3)]
    facts += [in_time & (F.col("earlier_terms") >= n) for n in (1, 3, 6)]
    facts += [days < YEAR[0], days > YEAR[1], F.hour("policy_end_date") > 0]
    facts += [F.coalesce("corrected_name", F.lit("")) == "", chassis == "", F.length(chassis) < CHASSIS_LENGTH, engine == ""]
    facts += [F.col("cleaned_veh_reg_no").isNull() | F.col("cleaned_veh_reg_no").isin("", "new"), F.col("cleaned_new_branch_name").isNull()]
    return [F.coalesce(fact, F.lit(False)).cast("int") for fact in facts]


def _trained(training: DataFrame) -> tuple[list[float], float]:
    """Weights of the facts and the intercept; without training terms every probability is a half."""
    counted = training.groupBy("facts").agg(F.count("*").alias("terms"), F.sum("renewed").alias("renewed"))
    # Both outcomes of each combination count a little more than seen, so that no weight grows without bound.
    outcomes = counted.select("facts", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("renewed") + 0.01).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("terms") - F.col("renewed") + 0.01).alias("weight")))).alias("o"))
    outcomes = outcomes.select(array_to_vector(F.col("facts").cast("array<double>")).alias("features"), "o.*")
    if outcomes.isEmpty():
        return [], 0.0
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=100, standardization=False).fit(outcomes)
    return model.coefficients.toArray().tolist(), model.intercept


def score_upcoming_renewals(terms: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, trained_until: dt.datetime = TRAINED_UNTIL) -> DataFrame:
    """Renewal probability of the terms that ended from ``trained_until`` to ``as_of``, and of those that end soon after.

    Only terms that ended before ``trained_until`` train the model.  The ``holdout`` terms carry
    their outcome, so that the probabilities can be judged; ``upcoming`` ones have none.
    """
    at = lambda when: F.lit(when).cast("timestamp_ntz")
    end = F.col("policy_end_date")
    flagged = add_renewal_status(histories(terms, "cleaned_veh_reg_no", "cleaned_new_branch_name"), as_of)
    flagged = running_count(flagged, HISTORY_KEYS, TERM_ORDER, F.lit(True), "terms_so_far")
    flagged = running_count(flagged, HISTORY_KEYS, TERM_ORDER, F.col("linked"), "earlier_renewals")
    upcoming = (F.col("renewed_flag") == OPEN) & (end > at(as_of)) & (end <= at(as_of + dt.timedelta(days=UPCOMING_DAYS)))
    role = F.when(end < at(trained_until), TRAINING).when(end <= at(as_of), HOLDOUT).when(upcoming, UPCOMING)
    scored = flagged.withColumn("earlier_terms", F.col("terms_so_far") - 1).select(
        "row_id", role.alias("role"), (F.col("renewed_flag") == RENEWED).cast("int").alias("renewed"), F.array(*known_facts()).alias("facts"))
    scored = materialize(scored.where("role is not null"), "renewal-facts")
    weights, intercept = _trained(scored.where(F.col("role") == TRAINING))
    total = functools.reduce(operator.add, (F.col("facts")[i] * w for i, w in enumerate(weights)), F.lit(intercept))
    return scored.where(F.col("role") != TRAINING).select(
        "row_id", "role", F.when(F.col("role") == HOLDOUT, F.col("renewed")).alias("renewed"), (1 / (1 + F.exp(-total))).alias("renewal_probability"))
