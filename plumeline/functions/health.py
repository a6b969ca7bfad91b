"""Comparison of readings with the WHO thresholds and the PM2.5 risk bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumeline.catalog import RISK_BANDS, WEATHER, WHO_THRESHOLDS
from plumeline.functions.text import literal, lookup, is_in


def who_threshold() -> Column:
    return lookup("parameter", WHO_THRESHOLDS)


def is_pollutant() -> Column:
    """Return true for any non-weather parameter, including unlisted ones. Nulls propagate."""
    return ~is_in("parameter", WEATHER)


def exceeds_threshold() -> Column:
    """Check whether ``value`` is strictly above ``who_threshold``; false if either is null."""
    return F.expr("coalesce(value > who_threshold, false)")


def exceedance_ratio() -> Column:
    """Return the equivalent of ``round_half_up(value / who_threshold)``.

    This runs on every reading, so expensive decimal rounding is only used for ratios that are
    near a rounding tie or very large.
    """
    percent = "(value / who_threshold * 100)"
    use_fast_path = (
        f"abs({percent}) < 1e9 AND abs({percent} - rint({percent})) < 0.499D"
    )
    exact = "round(round(value / who_threshold, 8), 2)"
    return F.expr(f"if({use_fast_path}, rint({percent}) / 100, {exact})")


def risk_score(mean_pm25: str) -> Column:
    """Return the risk band (1 to 6) of an unrounded PM2.5 mean. Nulls propagate."""
    cases = " ".join(
        f"WHEN round({mean_pm25}, 8) <= {literal(band.up_to)} THEN {band.score}"
        for band in RISK_BANDS
    )
    return F.expr(f"CASE {cases} END")


def risk_label(score: str) -> Column:
    return lookup(score, {band.score: band.label for band in RISK_BANDS})
