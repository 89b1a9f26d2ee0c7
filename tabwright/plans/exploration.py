"""Exploratory data analysis tables for raw card payments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.functions.clock import SECONDS_PER_HOUR, hour_of_day
from tabwright.functions.numeric import percent
from tabwright.operators import profile
from tabwright.operators.distributions import MAX_CLASSES, box_stats, histogram
from tabwright.operators.rows import preview, union_all, replace_nans_with_null
from tabwright.plans.fraud import LABEL
from tabwright.plans.ingest import read_source
from tabwright.plans.preparation import collect_report_rows
from tabwright.session import materialize_bounded, run_concurrently
from tabwright.sources import documents
from tabwright.sources.schemas import CARD_TXNS, COMPONENTS
from tabwright.sources.tables import write_table

TIME_BINS = 48
AMOUNT_BINS = 50


def time_histogram(payments: DataFrame) -> DataFrame:
    """Compute a per-class density histogram of payments over elapsed hours."""
    bins = histogram(payments, LABEL, "time_s", TIME_BINS, unit=float(SECONDS_PER_HOUR))
    return bins.selectExpr(
        LABEL, "bin", "low AS from_hour", "high AS to_hour", "n_rows", "density"
    )


def amount_histogram(payments: DataFrame) -> DataFrame:
    """Compute a per-class density histogram of positive amounts on a log scale."""
    bins = histogram(
        payments, LABEL, "if(amount > 0, log10(amount), NULL)", AMOUNT_BINS
    )
    edges = ("pow(10, low) AS from_amount", "pow(10, high) AS to_amount")
    return bins.selectExpr(LABEL, "bin", *edges, "n_rows", "density", "excluded")


def _unpivot_section(
    df: DataFrame, section: str, item: str, statistics: Mapping[str, str]
) -> DataFrame:
    """Unpivot to (section, item, statistic, value). ``section``, ``item`` and the ``statistics`` values are SQL."""
    values = sql.inline(
        {"statistic": sql.literal(name), "value": f"double({x})"}
        for name, x in statistics.items()
    )
    return df.selectExpr(f"{section} AS section", f"string({item}) AS item", values)


def _build_count_sections(payments: DataFrame) -> list[DataFrame]:
    """Compute null counts, class balance and hourly fraud rates from a single aggregation by class and hour."""
    columns = payments.columns[1:]
    agg_exprs = {
        "n": "count(1)",
        "gaps": sql.array(
            f"count(1) - count({sql.quote(column)})" for column in columns
        ),
    }
    with_hour_df = sql.with_columns(
        replace_nans_with_null(payments), {"hour": hour_of_day("time_s")}
    )
    counts = materialize_bounded(
        sql.aggregate(with_hour_df, [LABEL, "hour"], agg_exprs),
        MAX_CLASSES,
        "classes and hours",
    )
    null_counts = sql.aggregate(
        counts.selectExpr("posexplode(gaps) AS (index, n)"), ["index"], {"n": "sum(n)"}
    )
    class_counts = sql.aggregate(
        counts.filter(f"{LABEL} IS NOT NULL"), [LABEL], {"n": "sum(n)"}
    )
    class_balance = sql.with_columns(
        class_counts, {"share": percent("n", "sum(n) OVER ()")}
    )
    fraud_rate_expr = percent(f"sum(if({LABEL} = 1, n, 0))", "sum(n)")
    hourly_rates = sql.aggregate(
        counts.filter("hour IS NOT NULL"), ["hour"], {"rate": fraud_rate_expr}
    )
    return [
        _unpivot_section(
            null_counts, "'nulls'", f"{sql.literal(columns)}[index]", {"count": "n"}
        ),
        _unpivot_section(
            class_balance, "'class'", LABEL, {"count": "n", "percent": "share"}
        ),
        _unpivot_section(hourly_rates, "'hour'", "hour", {"fraud_percent": "rate"}),
    ]


def payment_report(payments: DataFrame, amounts: DataFrame) -> DataFrame:
    """Build one table of row, duplicate, null and class counts, ``amounts`` stats, hourly fraud and correlations."""
    table_stats = sql.aggregate(
        profile.duplicate_profile(payments, ["txn_id"]),
        [],
        {
            "rows": "coalesce(sum(n_groups * group_size), 0)",
            "duplicates": "coalesce(sum(surplus_rows), 0)",
            "duplicate_percent": "sum(surplus_percent)",
        },
    )
    count_sections, correlations = run_concurrently(
        payments.sparkSession,
        [
            lambda: _build_count_sections(payments),
            lambda: materialize_bounded(
                profile.target_correlation(payments, COMPONENTS, LABEL),
                len(COMPONENTS),
                "features",
            ),
        ],
    )
    stat_exprs = dict(
        count="n",
        mean="mean",
        std="std",
        min="lowest",
        q1="q1",
        median="median",
        q3="q3",
        max="highest",
    )
    return union_all(
        [
            _unpivot_section(
                table_stats,
                "'table'",
                "'all'",
                {name: sql.quote(name) for name in table_stats.columns},
            ),
            *count_sections,
            _unpivot_section(amounts, "'amount'", LABEL, stat_exprs),
            _unpivot_section(
                correlations, "'correlation'", "feature", {"pearson": "correlation"}
            ),
            _unpivot_section(
                profile.top_correlations(correlations),
                "concat('top_', direction)",
                "feature",
                {"rank": "rank"},
            ),
        ]
    )


def run_exploration(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet"
) -> DataFrame:
    """Write and return the ``report`` table.

    Also writes the ``box_stats``, ``time_histogram`` and ``amount_histogram`` tables, and ``overview.json`` with the
    column types and the first five rows.
    """
    payments = read_source(spark, CARD_TXNS, source, source_format, output)
    amount_stats = materialize_bounded(
        profile.describe_by_group(payments, LABEL, "amount"), MAX_CLASSES, "classes"
    )
    table_builders = {
        "report": partial(payment_report, amounts=amount_stats),
        "box_stats": partial(
            box_stats, label=LABEL, column="amount", quartiles=amount_stats
        ),
        "time_histogram": time_histogram,
        "amount_histogram": amount_histogram,
    }

    def write(name: str) -> DataFrame:
        return write_table(table_builders[name](payments), f"{output}/{name}")

    def write_overview() -> None:
        overview = {
            "column_types": dict(payments.dtypes),
            "first_rows": collect_report_rows(preview(payments, "txn_id")),
        }
        documents.write_json(spark, f"{output}/overview.json", overview)

    with documents.producing(spark, output):
        report, *_ = run_concurrently(
            spark, [*(partial(write, name) for name in table_builders), write_overview]
        )
    return report
