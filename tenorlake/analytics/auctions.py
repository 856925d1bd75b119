"""Auction analytics: security master, supply, liquidity and yield impact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.analytics.curves import with_linear_yield
from tenorlake.analytics.histories import (
    CURVE_POINT_KEYS,
    history_window,
    change,
    get_yield_history,
)
from tenorlake.functions.parsing import is_full_match
from tenorlake.functions.rates import BP_PER_UNIT, DAYS_PER_YEAR, to_basis_points
from tenorlake.functions.values import (
    all_not_null,
    finite_or_null,
    is_positive,
    replace_nan_with_null,
)
from tenorlake.operators.asof import asof_join
from tenorlake.operators.latest import greatest_by, latest_values

# Tie-breakers, in priority order, for rows of the same auction with the same load timestamp.
_SECURITY_TERM_COLUMNS = (
    "issue_date",
    "maturity_date",
    "int_rate",
    "security_type",
    "security_term",
)


def build_security_master(auctions: DataFrame, as_of: date) -> DataFrame:
    """Return one row per security with the terms of its first auction.

    Reopenings only increase ``auction_count``. A security is active if it has been issued and has
    not matured on ``as_of``.
    """

    def nulls_last(name: str) -> list[Column]:
        return [F.isnull(name).alias(f"lacks_{name}"), F.col(name)]

    load_age = (F.lit(as_of).cast("timestamp_ntz") - F.col("_loaded_at")).alias("age")
    sort_keys = [
        *nulls_last("auction_date"),
        load_age,
        *(c for name in _SECURITY_TERM_COLUMNS for c in nulls_last(name)),
    ]
    security_type = F.upper("first.security_type")
    is_active = (F.col("first.issue_date") <= as_of) & (
        F.col("first.maturity_date") > as_of
    )
    return (
        replace_nan_with_null(auctions)
        .filter(F.isnotnull("cusip"))
        .groupBy("cusip")
        .agg(
            F.min(F.struct(*sort_keys)).alias("first"),
            F.count_distinct("auction_date").alias("auction_count"),
        )
        .select(
            "cusip",
            security_type.alias("security_type"),
            "first.issue_date",
            "first.maturity_date",
            F.when(security_type == "BILL", 0.0)
            .otherwise(F.col("first.int_rate"))
            .alias("coupon_rate"),
            F.col("first.security_term").alias("original_term"),
            "auction_count",
            is_active.eqNullSafe(True).alias("is_active"),
        )
    )


def compute_monthly_supply(auctions: DataFrame) -> DataFrame:
    """Compute monthly issuance, redemptions and debt outstanding per market.

    Months with no issuance or redemptions are omitted.
    """
    auction_keys = [
        "govt_curve",
        "cusip",
        "auction_date",
        "issue_date",
        "maturity_date",
    ]
    valid_auctions = auctions.filter(F.col("maturity_date") > F.col("issue_date"))
    amount = F.col("total_accepted_amt")
    zero = F.lit(0).cast("long")
    flows = F.stack(
        F.lit(2),
        *(F.last_day("issue_date"), amount, zero),
        *(F.last_day("maturity_date"), zero, amount),
    )
    net_issuance = F.col("issued_amt") - F.col("matured_amt")
    return (
        latest_values(valid_auctions, auction_keys, "total_accepted_amt")
        .select("govt_curve", flows.alias("month_end", "issued", "matured"))
        .groupBy("govt_curve", "month_end")
        .agg(F.sum("issued").alias("issued_amt"), F.sum("matured").alias("matured_amt"))
        .withColumn(
            "outstanding_amt",
            F.sum(net_issuance).over(history_window("govt_curve", day="month_end")),
        )
    )


def compute_yield_concessions(
    auctions: DataFrame, yields: DataFrame, days: int = 5
) -> DataFrame:
    """Compute yield changes at each bond's tenor over the ``days`` before and after its auction."""
    is_whole_year_term = is_full_match("security_term", "[0-9]+-Year")
    tenor = F.concat(F.substring_index("security_term", "-", 1), F.lit("Y")).alias(
        "tenor"
    )
    coupon_auctions = (
        auctions.filter(
            F.upper("security_type").isin("NOTE", "BOND") & is_whole_year_term
        )
        .select("cusip", "auction_date", "govt_curve", tenor)
        .dropna()
        .distinct()
    )
    window = history_window(*CURVE_POINT_KEYS)
    yield_changes = get_yield_history(
        yields.filter(F.col("tenor").endswith("Y"))
    ).select(
        F.col("curve_type").alias("govt_curve"),
        "tenor",
        "date",
        "yield",
        change("yield", window, days).alias("before"),
        (F.lead("yield", days).over(window) - F.col("yield")).alias("after"),
    )
    return asof_join(
        coupon_auctions, yield_changes, ["govt_curve", "tenor"], "auction_date", "date"
    ).select(
        *coupon_auctions.columns,
        F.col("yield").alias("auction_yield"),
        to_basis_points(F.col("before")).alias("before_bp"),
        to_basis_points(F.col("after")).alias("after_bp"),
    )


def compute_auction_tails(auctions: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute the spread of each auction's clearing yield over its market's latest prior curve.

    The curve is interpolated at the security's remaining maturity. ``tail_bp`` is null if the
    yield, maturity or curve is missing. It is also null for TIPS, which clear at a real yield that
    is not comparable to the nominal curve.
    """
    auction_keys = ["govt_curve", "cusip", "auction_date"]
    days_to_maturity = F.datediff("maturity_date", "auction_date")
    derived_columns = {
        "auction_yield": finite_or_null("high_investment_rate"),
        "years_left": F.when(days_to_maturity > 0, days_to_maturity / DAYS_PER_YEAR),
        "security_type": F.upper("security_type"),
    }
    valid_auctions = auctions.filter(all_not_null("cusip", "auction_date")).withColumns(
        derived_columns
    )
    is_complete = all_not_null("auction_yield", "years_left").alias("is_complete")
    deduplicated = greatest_by(
        valid_auctions, auction_keys, [is_complete, "_loaded_at", *derived_columns]
    )
    with_prior_day = deduplicated.withColumn("eve", F.date_sub("auction_date", 1))
    market_curves = curves.withColumnsRenamed(
        {"curve_type": "govt_curve", "date": "curve_date"}
    )
    joined = asof_join(
        with_prior_day, market_curves, ["govt_curve"], "eve", "curve_date"
    )
    tail_bp = BP_PER_UNIT * (F.col("auction_yield") - F.col("curve_yield"))
    return (
        with_linear_yield(joined, F.col("years_left"), "curve_yield")
        .select(*auction_keys, *derived_columns, "curve_date", "curve_yield")
        .withColumn(
            "tail_bp", F.when(~F.col("security_type").eqNullSafe("TIPS"), tail_bp)
        )
    )


def compare_on_off_the_run_liquidity(
    prices: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Compare monthly mean bid-ask spread and volume for on-the-run and off-the-run issues.

    An issue is on the run from its first auction until a newer issue with the same market, type
    and term is auctioned. Quotes are pre-aggregated by security and date before joining to issues.
    """
    group_keys = ["govt_curve", "security_type", "security_term"]
    issues = (
        auctions.filter(all_not_null("cusip", "auction_date", *group_keys))
        .withColumn("security_type", F.upper("security_type"))
        .groupBy("cusip")
        .agg(F.min(F.struct("auction_date", *group_keys)).alias("first"))
        .select("cusip", "first.*")
    )
    on_the_run_periods = (
        issues.select(*group_keys, "auction_date")
        .distinct()
        .withColumn(
            "displaced_on",
            F.lead("auction_date").over(
                history_window(*group_keys, day="auction_date")
            ),
        )
    )
    is_valid_quote = (
        is_positive("bid") & is_positive("ask") & (F.col("bid") <= F.col("ask"))
    )
    spread = F.when(is_valid_quote, F.col("ask") - F.col("bid"))
    daily_totals = (
        prices.distinct()
        .groupBy("cusip", "date")
        .agg(
            F.count("*").alias("quotes"),
            F.sum(spread).alias("spread_sum"),
            F.count(spread).alias("spreads"),
            F.sum(F.col("volume").cast("double")).alias("volume_sum"),
            F.count("volume").alias("volumes"),
        )
    )
    is_on_the_run = F.isnull("displaced_on") | (F.col("date") < F.col("displaced_on"))
    return (
        daily_totals.join(
            issues.join(on_the_run_periods, [*group_keys, "auction_date"]), "cusip"
        )
        .filter(F.col("date") >= F.col("auction_date"))
        .groupBy(
            *group_keys,
            F.last_day("date").alias("month_end"),
            is_on_the_run.alias("on_the_run"),
        )
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.try_divide(F.sum("spread_sum"), F.sum("spreads")).alias("mean_spread"),
            F.try_divide(F.sum("volume_sum"), F.sum("volumes")).alias("mean_volume"),
        )
    )
