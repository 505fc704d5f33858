"""Generate synthetic payments at any scale to test a cluster or job without real data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, cos, least, lit, log1p, sqrt, when

from tillwatch.functions.draws import SEED, random_uniform
from tillwatch.functions.numeric import AMOUNT_CEILING
from tillwatch.schema import AMOUNT_COL, COMPONENT_COLS, ID_COL, LABEL_COL, TIME_COL

# Summary statistics of a typical two-day card transaction dataset.
FRAUD_RATE = 0.00172
PERIOD_SECONDS = 172_792
MEAN_AMOUNT = 88.35

# Fraud rows get extra noise in the first components, and their amount is scaled by a multiplier in this range.
NOISY_COMPONENT_COLS = COMPONENT_COLS[:5]
FRAUD_NOISE = 0.5
FRAUD_AMOUNT_MULTIPLIERS = (1.5, 3.0)


def generate_synthetic_payments(
    spark: SparkSession, n_rows: int, fraud_rate: float = FRAUD_RATE, seed: int = SEED
) -> DataFrame:
    """Generate payments with Gaussian components, exponentially distributed amounts and times that increase with ID."""

    def uniform(salt: str) -> Column:
        return random_uniform(f"synthetic {salt}", "id", seed=seed)

    def exponential(salt: str) -> Column:
        return -log1p(-uniform(salt))

    def normal(salt: str) -> Column:
        return sqrt(2 * exponential(f"{salt} radius")) * cos(
            math.tau * uniform(f"{salt} angle")
        )

    is_fraud = uniform("label") < fraud_rate
    components = {name: normal(name) for name in COMPONENT_COLS}
    for name in NOISY_COMPONENT_COLS:
        components[name] += when(
            is_fraud, FRAUD_NOISE * normal(f"{name} noise")
        ).otherwise(0.0)
    low, high = FRAUD_AMOUNT_MULTIPLIERS
    multiplier = when(is_fraud, low + (high - low) * uniform("factor")).otherwise(1.0)
    return spark.range(n_rows).select(
        (col("id") + 1).alias(ID_COL),
        ((col("id") + uniform("time")) * PERIOD_SECONDS / n_rows).alias(TIME_COL),
        *(value.alias(name) for name, value in components.items()),
        (
            least(MEAN_AMOUNT * exponential("amount"), lit(AMOUNT_CEILING)) * multiplier
        ).alias(AMOUNT_COL),
        is_fraud.cast("int").alias(LABEL_COL),
    )
