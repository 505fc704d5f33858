"""A classifier bundled with the preprocessing and metadata needed to score raw payments."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwatch.errors import InputError, ModelError
from tillwatch.functions.numeric import missing_to_zero
from tillwatch.models.classifiers import Classifier, LinearModel
from tillwatch.models.learners import Learner, fit_all
from tillwatch.models.table_forest import load_trees
from tillwatch.operators.scaling import IDENTITY_SCALER, Scaler
from tillwatch.runtime import records_to_df
from tillwatch.schema import FEATURE_COLS, SCORE_COL
from tillwatch.sources.stores import StoredTable

log = logging.getLogger(__name__)

# Every model flags a payment for review when its score is at or above this low threshold. It is also the default
# for models without a tuned threshold.
SERVING_THRESHOLD = 0.105

# Spark and Hadoop error messages that indicate a corrupt or missing file rather than a transient failure.
_CORRUPT_FILE_PATTERN = re.compile(
    "CANNOT_READ_FILE_FOOTER|PATH_NOT_FOUND|not a Parquet file|ParquetDecodingException|ChecksumException"
    "|FileNotFoundException"
)


def build_signature(features: Sequence[str]) -> list[dict]:
    """Build the model signature: the names, order and types of its inputs and output."""
    fields = [
        *(("input", name, "double") for name in features),
        ("output", "prediction", "int"),
    ]
    return [
        {
            "field_no": field_no,
            "direction": direction,
            "field_name": name,
            "field_type": field_type,
        }
        for field_no, (direction, name, field_type) in enumerate(fields, start=1)
    ]


@dataclass(frozen=True)
class FraudModel:
    """A classifier with its fitted scaler, decision threshold and feature order."""

    classifier: Classifier
    scaler: Scaler = IDENTITY_SCALER
    threshold: float = SERVING_THRESHOLD
    features: tuple[str, ...] = FEATURE_COLS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        learner: Learner,
        scaled: Sequence[str] = (),
        features: Sequence[str] = FEATURE_COLS,
    ) -> Self:
        """Fit on valid payments, first standardizing the `scaled` features with statistics from the same data."""
        scaler = Scaler.fit(train_df, scaled) if scaled else IDENTITY_SCALER
        [classifier] = fit_all(scaler.apply(train_df), [learner], features)
        return cls(classifier, scaler, features=tuple(features))

    def with_score(
        self, payments_df: DataFrame, output_col: str = SCORE_COL
    ) -> DataFrame:
        """Add the fraud probability as `output_col`. Null, NaN and absent features are treated as 0."""
        imputed_df = payments_df.select(
            struct("*").alias("_payment"), *impute_features(payments_df, self.features)
        )
        return self.classifier.with_score(
            self.scaler.apply(imputed_df), self.features, output_col
        ).select("_payment.*", output_col)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank the features by impurity decrease or coefficient magnitude. Coefficients keep their sign."""
        importances = self.classifier.importances(self.features).tolist()
        ranked = sorted(
            zip(self.features, importances, strict=True), key=lambda pair: -abs(pair[1])
        )
        records = (
            {"feature_name": name, "importance": value, "rank_no": rank}
            for rank, (name, value) in enumerate(ranked, start=1)
        )
        return records_to_df(
            spark, records, "feature_name string, importance double, rank_no int"
        )

    def unscaled_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the forest's nodes with split thresholds in the original feature units, as stored in the registry."""
        split_at = col("split_at")
        unscaled_thresholds = [
            when(col("split_feature") == name, split_at * stddev + mean)
            for name, (mean, stddev) in self.scaler.parameters.items()
        ]
        nodes_df = self.classifier.to_table(spark, self.features).drop("weight")
        return nodes_df.withColumn("split_at", coalesce(*unscaled_thresholds, split_at))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`. The manifest is written last, so a failed save leaves any existing model intact."""
        manifest = {
            "features": self.features,
            "threshold": self.threshold,
            "scaler": self.scaler.parameters,
        }
        manifest["signature"] = build_signature(self.features)
        if isinstance(self.classifier, LinearModel):
            manifest["linear"] = asdict(self.classifier)
        else:
            manifest["trees"] = {
                "table": f"nodes-{uuid.uuid4().hex}",
                "boosted": self.classifier.boosted,
            }
            nodes_table = StoredTable(spark, f"{path}/{manifest['trees']['table']}")
            nodes_table.replace(self.classifier.to_table(spark, self.features))
        StoredTable(spark, f"{path}/manifest").replace(
            records_to_df(
                spark, [{"manifest": json.dumps(manifest)}], "manifest string"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`, raising `ModelError` if it is missing or corrupt.

        Cluster and storage failures propagate unchanged, so that callers do not overwrite a valid model.
        """
        try:
            [(manifest_json,)] = StoredTable(spark, f"{path}/manifest").read().collect()
            manifest = json.loads(manifest_json)
            features = tuple(manifest["features"])
            if linear_params := manifest.get("linear"):
                classifier = LinearModel(
                    tuple(linear_params["coefficients"]), linear_params["intercept"]
                )
            else:
                nodes_df = StoredTable(
                    spark, f"{path}/{manifest['trees']['table']}"
                ).read()
                classifier = load_trees(
                    nodes_df, features, manifest["trees"]["boosted"]
                )
            scaler = Scaler(
                {name: tuple(stats) for name, stats in manifest["scaler"].items()}
            )
            return cls(classifier, scaler, manifest["threshold"], features)
        except (Py4JJavaError, PySparkException) as error:
            if _CORRUPT_FILE_PATTERN.search(str(error)):
                raise ModelError(f"the model at {path} is damaged") from error
            raise
        except (InputError, KeyError, ValueError) as error:
            raise ModelError(f"there is no readable model at {path}") from error

    @classmethod
    def load_first(cls, spark: SparkSession, paths: Sequence[str]) -> Self | None:
        """Load the first readable model in `paths`, or return None if there is none."""
        for path in paths:
            try:
                return cls.load(spark, path)
            except ModelError as error:
                log.info("%s", error)
        return None


def impute_features(
    payments_df: DataFrame,
    features: Sequence[str] = FEATURE_COLS,
    fill: Callable[[str], Column] = missing_to_zero,
) -> list[Column]:
    """Return one column per feature with missing values imputed by `fill`. Absent columns become a constant 0."""
    existing_cols = set(payments_df.columns)
    return [
        fill(name) if name in existing_cols else lit(0.0).alias(name)
        for name in features
    ]
