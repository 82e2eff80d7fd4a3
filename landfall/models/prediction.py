"""Per-arrival models of stay duration and travel purpose, with time-based holdout scoring."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofweek,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from landfall.models.effects import fit_effects, log_stay_cells
from landfall.models.levels import level_key, with_summed_weights
from landfall.operators.counting import group_total
from landfall.runtime import checkpoint

HELD_OUT_DAYS = 60

# Pseudocount of arrivals that shrinks each level toward the overall average.
SHRINKAGE = 10.0

# Valid purpose codes: work, leisure and study.
KNOWN_PURPOSES = (1, 2, 3)

STAY_FACTORS = ("visa_type", "arrival_country", "mode", "airline", "age_band")
PURPOSE_FACTORS = ("stay_band", "age_band", "arrival_country", "weekday")


@dataclass(frozen=True)
class StayModel:
    """Ridge regression of ln(1 + stay): the overall mean plus one effect per factor known at arrival time.

    Stays are roughly symmetric on the log scale, so the back-transformed mean estimates the median, which
    minimizes absolute error. Rare or unseen countries and airlines get an effect near 0.
    """

    mean: float
    effects: DataFrame

    @classmethod
    def fit(cls, fact: DataFrame, shrinkage: float = SHRINKAGE) -> "StayModel":
        """Fit the model on the given arrivals."""
        cells = log_stay_cells(_with_age_band(fact), STAY_FACTORS)
        (mean,) = cells.selectExpr(
            "coalesce(sum(arrivals * target) / sum(arrivals), 0)"
        ).first()
        return cls(
            mean,
            fit_effects(
                cells.withColumn("target", col("target") - mean),
                STAY_FACTORS,
                shrinkage,
            ),
        )

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add ``predicted_stay`` to fact rows. Departure data is not required."""
        predicted = greatest(expm1(col("effect") + self.mean), lit(0.0))
        scored = with_summed_weights(
            _with_age_band(arrivals), self.effects, STAY_FACTORS
        )
        return scored.select(*arrivals.columns, predicted.alias("predicted_stay"))


@dataclass(frozen=True)
class PurposeModel:
    """Log-linear classifier: the odds of a purpose are its class prior times one weight per factor."""

    shares: Mapping[int, float]
    log_weights: DataFrame

    @classmethod
    def fit(cls, fact: DataFrame, shrinkage: float = SHRINKAGE) -> "PurposeModel":
        """Fit the model on arrivals with a known purpose."""
        labelled = _with_purpose_factors(fact.filter(_has_known_purpose()))
        count_exprs = [
            expr(f"count_if(visa_type = {purpose}) AS n{purpose}")
            for purpose in KNOWN_PURPOSES
        ]
        cells = checkpoint(
            labelled.groupBy(*PURPOSE_FACTORS).agg(
                count("*").alias("arrivals"), *count_exprs
            )
        )
        totals = cells.selectExpr(
            *(f"coalesce(sum(n{purpose}), 0) + 1" for purpose in KNOWN_PURPOSES)
        ).first()
        priors = {
            purpose: total / sum(totals)
            for purpose, total in zip(KNOWN_PURPOSES, totals, strict=True)
        }
        return cls(priors, _fit_log_weights(cells, priors, shrinkage))

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add the most likely purpose to fact rows as ``predicted_type``, and its probability as ``confidence``."""
        scored = with_summed_weights(
            _with_purpose_factors(arrivals), self.log_weights, PURPOSE_FACTORS
        )
        odds = {
            f"odds{purpose}": prior * exp(f"weight{purpose}")
            for purpose, prior in self.shares.items()
        }
        max_odds = greatest(*odds)
        predicted = coalesce(
            *(
                when(col(f"odds{purpose}") == max_odds, purpose)
                for purpose in self.shares
            )
        )
        confidence = max_odds / expr(" + ".join(odds))
        return scored.withColumns(odds).select(
            *arrivals.columns,
            predicted.alias("predicted_type"),
            confidence.alias("confidence"),
        )


def predict_stays(fact: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Train on earlier arrivals and return actual and predicted stays for the holdout period."""
    held_out = _is_held_out(fact, held_out_days)
    scored = StayModel.fit(fact.filter(~held_out)).predict(fact.filter(held_out))
    return scored.select(
        "id", "arrival_date", "visa_type", "duration", "predicted_stay"
    )


def predict_purposes(fact: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> DataFrame:
    """Train on earlier arrivals and predict the purpose of holdout arrivals and all those with an unknown purpose."""
    held_out = _is_held_out(fact, held_out_days)
    scored = PurposeModel.fit(fact.filter(~held_out)).predict(
        fact.filter(held_out | ~_has_known_purpose())
    )
    return scored.select(
        "id", "arrival_date", "visa_type", "predicted_type", "confidence"
    )


def _is_held_out(fact: DataFrame, held_out_days: int) -> Column:
    """Return whether an arrival falls in the ``held_out_days`` days ending on the latest arrival date."""
    (max_epoch_day,) = fact.agg(F.max(unix_date("arrival_date"))).first()
    return unix_date("arrival_date") > (max_epoch_day or 0) - held_out_days


def _has_known_purpose() -> Column:
    return col("visa_type").isin(*KNOWN_PURPOSES)


def _with_age_band(fact: DataFrame) -> DataFrame:
    """Bucket ages into five-year bands. Out-of-range ages get a null ``age_band``."""
    return fact.withColumn(
        "age_band", expr("if(age BETWEEN 0 AND 110, least(age, 80) DIV 5, NULL)")
    )


def _with_purpose_factors(fact: DataFrame) -> DataFrame:
    return _with_age_band(fact).withColumns(
        {
            "stay_band": floor(4 * log1p("duration")),
            "weekday": dayofweek("arrival_date"),
        }
    )


def _fit_log_weights(
    cells: DataFrame, priors: Mapping[int, float], shrinkage: float
) -> DataFrame:
    """Fit a log weight per level and purpose with one pass of iterative scaling.

    Each weight is the ratio of observed arrivals to those expected given the preceding factors, which
    avoids double counting correlated factors. Smoothing the numerator and denominator with ``shrinkage``
    pseudocounts keeps the weights of rare levels near 1.
    """
    scaled = cells.withColumns(
        {f"odds{purpose}": lit(prior) for purpose, prior in priors.items()}
    )
    total_odds = " + ".join(f"odds{purpose}" for purpose in priors)
    level_structs = []
    for factor in PURPOSE_FACTORS:
        ratios = {}
        for purpose, prior in priors.items():
            observed = group_total(factor, of=f"n{purpose}")
            expected = group_total(
                factor, of=expr(f"arrivals * odds{purpose} / ({total_odds})")
            )
            ratios[f"{factor}{purpose}"] = (observed + shrinkage * prior) / (
                expected + shrinkage * prior
            )
        odds = {
            f"odds{purpose}": expr(f"odds{purpose} * {factor}{purpose}")
            for purpose in priors
        }
        scaled = scaled.withColumns(ratios).withColumns(odds)
        log_weights = [
            expr(f"ln({factor}{purpose}) AS weight{purpose}") for purpose in priors
        ]
        level_structs.append(struct(level_key(factor).alias("level"), *log_weights))
    return checkpoint(
        scaled.select(inline(array(*level_structs))).dropDuplicates(["level"])
    )
