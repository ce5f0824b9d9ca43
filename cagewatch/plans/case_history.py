"""Queries over previously filed cases: audits, overlap analysis and reports.

Each query reads from ``store`` if provided, otherwise from the archived cases in the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cagewatch.functions.amounts import sum_counts, sum_amounts
from cagewatch.functions.payload import with_payload_fields
from cagewatch.operators.components import connected_components
from cagewatch.operators.digest import GroupDigest
from cagewatch.operators.ranking import first_per_key
from cagewatch.operators.sequences import with_neighbours
from cagewatch.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    ensure_parallelism,
    salted_join,
)
from cagewatch.plans.defaults import DEFAULT_RUN
from cagewatch.rule.alerts import CASE_HASH, CASE_HASH_PREFIX_COLUMNS
from cagewatch.rule.cases import CASE_PAYLOAD
from cagewatch.rule.evaluation import RuleInputs
from cagewatch.rule.runs import ARCHIVE, Run, RunSet
from cagewatch.rule.windows import AMOUNT, COUNT, END, START
from cagewatch.sinks.case_store import CaseStore
from cagewatch.sources.patrons import reported_patrons
from cagewatch.sources.specs import (
    PATRON_REVIEWS,
    STORED_CASE_DETAILS,
    STORED_CASES,
    TRANSACTIONS,
)
from cagewatch.sources.tables import Tables
from cagewatch.workspace import materialize

_TRANSACTION_KEY = list(TRANSACTIONS.key)


def stored_payload_fields(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Parse stored JSON payloads into typed columns; ``is_parsed`` is false if malformed."""
    _, details = _read_filed_cases(Tables(spark, data_dir), store)
    parsed = with_payload_fields(
        ensure_parallelism(details), "transattributeval", CASE_PAYLOAD
    )
    return parsed.drop("transdt", "qualifieddebitamt", "transattributeval")


def stored_case_audit(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Return one row per failed case check: missing or duplicate rows, or a wrong total or hash."""
    cases, details = _read_filed_cases(Tables(spark, data_dir), store)
    originals = cases.groupBy(CASE_HASH).agg(F.min("case_id").alias("case_id"))
    cases_with_totals = (
        cases.join(
            originals.selectExpr("case_id", "true AS is_original"), "case_id", "left"
        )
        .join(_recompute_case_totals(cases, details), "case_id", "full")
        .fillna(0, ["transaction_count", "amount"])
    )

    has_case = F.col(CASE_HASH).isNotNull()
    has_details = F.col("transaction_count") > 0
    compared_columns = {
        "count_differs": (COUNT, "transaction_count"),
        "amount_differs": (AMOUNT, "amount"),
        "hash_differs": (CASE_HASH, "digest"),
    }
    checks = {
        "no_case": ~has_case,
        "no_details": ~has_details,
        "repeated_detail": F.col("most_listings") > 1,
        "repeated_hash": has_case & F.col("is_original").isNull(),
        **{
            finding: has_case
            & has_details
            & ~F.col(stored).eqNullSafe(F.col(recomputed))
            for finding, (stored, recomputed) in compared_columns.items()
        },
    }
    findings = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    finding = F.explode(findings).alias("finding")
    return cases_with_totals.select("case_id", finding, "transaction_count", "amount")


def latest_case_per_transaction(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Assign each filed transaction to the latest case containing it, to avoid double counting."""
    cases, details = _read_filed_cases(Tables(spark, data_dir), store)
    case_txns = _join_case_transactions(
        cases.select("case_id", "ruleid", "ptnid", END, "process_date"), details
    )
    return (
        case_txns.groupBy(*_TRANSACTION_KEY)
        .agg(
            F.max(F.struct(END, "case_id", "ruleid", "ptnid")).alias("latest"),
            F.count("*").alias("case_count"),
            F.min("process_date").alias("first_filed"),
        )
        .select(
            "src_property",
            "transid",
            *[f"latest.{name}" for name in ("case_id", "ruleid", "ptnid", END)],
            "case_count",
            "first_filed",
        )
    )


def case_succession(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Count each case's shared, added and dropped transactions relative to its predecessor.

    The predecessor is the previous case with the same rule, patron and source.
    """
    cases, details = _read_filed_cases(Tables(spark, data_dir), store)
    keys = ["ptnid", "ruleid", "transsource"]
    order_by = [END, "case_id"]
    sequenced = with_neighbours(
        cases.select(*keys, *order_by),
        keys,
        order_by,
        F.struct(*order_by),
        HotKeys.find(cases, keys),
    )
    sequenced = materialize(sequenced)

    # Explode each detail row to its own case and the next one to avoid a self-join between cases.
    details = details.select("case_id", *_TRANSACTION_KEY)
    target_cases = F.posexplode(F.array_compact(F.array("case_id", "next.case_id")))
    in_current = F.col("is_own")
    in_previous = F.col("is_inherited")
    overlaps = (
        salted_join(details, sequenced, ["case_id"], spread_by=["transid"])
        .select(*_TRANSACTION_KEY, target_cases.alias("step", "case_id"))
        .groupBy(*_TRANSACTION_KEY, "case_id")
        .agg(
            (F.min("step") == 0).alias("is_own"),
            (F.max("step") == 1).alias("is_inherited"),
        )
        .groupBy("case_id")
        .agg(
            F.count_if(in_current & in_previous).alias("shared_count"),
            F.count_if(~in_previous).alias("added_count"),
            F.count_if(~in_current).alias("dropped_count"),
        )
    )
    cases_with_previous = sequenced.select(
        "case_id",
        "ptnid",
        F.col("previous.case_id").alias("previous_case_id"),
        F.datediff(END, f"previous.{END}").alias("days_since"),
    )
    return cases_with_previous.join(overlaps, "case_id", "left").fillna(
        0, overlaps.columns
    )


def case_families(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Assign each case to a family: a connected component of cases that share transactions."""
    cases, details = _read_filed_cases(Tables(spark, data_dir), store)
    case_txns = materialize(_join_case_transactions(cases.select("case_id"), details))
    # Linking a transaction's cases to its first case connects them without generating all pairs.
    first_cases = materialize(
        case_txns.groupBy(*_TRANSACTION_KEY).agg(F.min("case_id").alias("first"))
    )
    edges = (
        salted_join(case_txns, first_cases, _TRANSACTION_KEY, spread_by=["case_id"])
        .filter(F.col("case_id") != F.col("first"))
        .select(F.col("case_id").alias("a"), F.col("first").alias("b"))
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "case_id")
    first_seen_counts = first_cases.groupBy(F.col("first").alias("case_id")).count()
    members = materialize(
        cases.join(components, "case_id", "left")
        .join(first_seen_counts, "case_id", "left")
        .selectExpr(
            "case_id", "coalesce(component, case_id) AS component", "count", START, END
        )
    )
    families = members.groupBy("component").agg(
        F.min("case_id").alias("family_id"),
        F.count("*").alias("family_cases"),
        sum_counts("count").alias("family_transactions"),
        F.min(START).alias("family_start"),
        F.max(END).alias("family_end"),
    )
    members = members.select("case_id", "component")
    return salted_join(members, families, ["component"], spread_by=["case_id"]).drop(
        "component"
    )


def case_lineage(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Return one row per case hash, with its origin and position in the patron's case history.

    A patron's cases are ordered by process date, window end and hash, across all rules and sources.
    ``new_transactions`` counts the transactions that are in none of the patron's earlier cases.
    """
    cases, details = _read_filed_cases(Tables(spark, data_dir), store)
    deduped = materialize(first_per_key(cases, [CASE_HASH], ["case_id"]))
    order_by = ["process_date", END, CASE_HASH]
    hot_keys = HotKeys.find(deduped, ["ptnid"])
    sequenced = materialize(
        with_neighbours(deduped, ["ptnid"], order_by, F.col(CASE_HASH), hot_keys)
    )

    case_txns = materialize(
        _join_case_transactions(
            sequenced.select("case_id", "ptnid", "position"), details
        )
    )
    first_case_id = F.min_by("case_id", "position").alias("first")
    first_cases = case_txns.groupBy(*_TRANSACTION_KEY, "ptnid").agg(first_case_id)
    counts = (
        case_txns.selectExpr("case_id", "false AS is_first")
        .union(first_cases.selectExpr("first", "true"))
        .groupBy("case_id")
        .agg(
            F.expr("count_if(NOT is_first) AS transaction_count"),
            F.expr("count_if(is_first) AS new_transactions"),
        )
    )
    origins = (
        store.creations.read()
        if store
        else deduped.withColumn("filed_by", F.lit(ARCHIVE))
    )
    return (
        sequenced.join(counts, "case_id", "left")
        .join(origins.select("case_id", "filed_by"), "case_id", "left")
        .fillna({"filed_by": ARCHIVE, "transaction_count": 0, "new_transactions": 0})
        .selectExpr(
            *(
                CASE_HASH,
                "ruleid",
                "ptnid",
                "transsource",
                END,
                "process_date",
                "filed_by",
            ),
            "transaction_count",
            "position - 1 AS earlier_cases",
            "previous AS previous_hash",
            "new_transactions",
        )
    )


def alert_case_history(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    store: CaseStore | None = None,
) -> DataFrame:
    """Return a run's worklist: alerted patrons with their prior cases and latest review outcome."""
    tables = Tables(spark, data_dir)
    inputs = RuleInputs.load(tables)
    cases, _ = _read_filed_cases(tables, store)
    prior_case_stats = (
        cases.filter(F.col("process_date") < run.process_date)
        .groupBy("ptnid")
        .agg(
            F.count_distinct(CASE_HASH).alias("earlier_cases"),
            F.count_distinct("ruleid").alias("earlier_rules"),
            F.max("process_date").alias("last_case_date"),
        )
    )
    closed_reviews = tables.read(PATRON_REVIEWS).filter(
        F.col("outcome").isNotNull() & (F.col("review_date") < run.process_date)
    )
    newest_first = [F.desc("review_date"), F.desc("review_id")]
    last_review = first_per_key(closed_reviews, ["ptnid"], newest_first).selectExpr(
        "ptnid", "review_date AS last_review_date", "outcome AS last_outcome"
    )
    return (
        inputs.windows(RunSet([run]))
        .join(
            inputs.customers.withColumnRenamed("customernumber", "ptnid"),
            "ptnid",
            "left",
        )
        .select("ptnid", "customername", END, AMOUNT)
        .join(prior_case_stats, "ptnid", "left")
        .join(last_review, "ptnid", "left")
        .fillna(0, ["earlier_cases", "earlier_rules"])
    )


def case_volume_report(
    spark: SparkSession, data_dir: str, store: CaseStore | None = None
) -> DataFrame:
    """Count filed cases and patrons by rule and month, with rule subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    cases, _ = _read_filed_cases(tables, store)
    by_patron = (
        first_per_key(cases, [CASE_HASH], ["case_id"])
        .groupBy(
            "ptnid", "ruleid", F.trunc("process_date", "month").alias("filed_month")
        )
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("islookback") == "1").alias("lookbacks"),
            F.max(AMOUNT).alias(AMOUNT),
        )
    )
    reported_patron_id = F.when(F.col("is_reported"), F.col("ptnid"))
    return (
        by_patron.join(reported_patrons(tables), "ptnid", "left")
        .rollup(F.col("ruleid"), F.col("filed_month"))
        .agg(
            F.sum("cases").alias("case_count"),
            F.sum("lookbacks").alias("lookback_cases"),
            F.count_distinct("ptnid").alias("patrons"),
            F.count_distinct(reported_patron_id).alias("reported_patrons"),
            F.max(AMOUNT).alias("largest_amount"),
        )
        .filter(F.col("case_count") > 0)
    )


def _read_filed_cases(
    tables: Tables, store: CaseStore | None
) -> tuple[DataFrame, DataFrame]:
    """Read the case and detail rows from the store or archive, using the archive's columns."""
    if store is None:
        return tables.read(STORED_CASES), tables.read(STORED_CASE_DETAILS)
    return (
        store.cases.read().select(*STORED_CASES.columns),
        store.details.read().select(*STORED_CASE_DETAILS.columns),
    )


def _join_case_transactions(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per distinct case and transaction pair, including the case's columns."""
    detail_keys = details.select("case_id", *_TRANSACTION_KEY)
    return salted_join(
        detail_keys, cases, ["case_id"], spread_by=["transid"]
    ).distinct()


def _recompute_case_totals(cases: DataFrame, details: DataFrame) -> DataFrame:
    """Recompute the totals and hash (as ``digest``) for each case ID from its detail rows."""
    hash_prefixes = cases.select("case_id", *CASE_HASH_PREFIX_COLUMNS)

    def prepare_transactions(details: DataFrame, hot_keys: HotKeys) -> DataFrame:
        deduped = details.groupBy(*_TRANSACTION_KEY, "case_id").agg(
            F.max("qualifieddebitamt").alias("amount"), F.count("*").alias("listings")
        )
        return hot_keys.join(
            deduped, hash_prefixes, ["case_id"], "left", spread_by=["transid"]
        )

    aggregations = [
        F.count("*").alias("transaction_count"),
        sum_amounts("amount").alias("amount"),
        F.max("listings").alias("most_listings"),
    ]
    digest = GroupDigest(["case_id"], CASE_HASH_PREFIX_COLUMNS, "transid", aggregations)
    hot_keys = HotKeys.find(details, ["case_id"])
    hot_rows, regular_rows = hot_keys.split(details)
    totals = digest.gathered(prepare_transactions(regular_rows, NO_HOT_KEYS))
    if hot_keys:
        totals = totals.unionByName(
            digest.streamed(prepare_transactions(hot_rows, hot_keys))
        )
    return totals.drop(*CASE_HASH_PREFIX_COLUMNS)
