"""Model registry that tracks the versions of a random forest, each with a stage, tree nodes and a signature."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tillwatch.errors import ModelError
from tillwatch.functions.numeric import all_finite
from tillwatch.functions.timestamps import timestamp_ntz_literal
from tillwatch.models.fraud_model import SERVING_THRESHOLD, FraudModel, build_signature
from tillwatch.models.serving import predict_payments
from tillwatch.models.table_forest import load_trees
from tillwatch.operators.ordering import with_row_number
from tillwatch.runtime import materialize, records_to_df
from tillwatch.schema import FEATURE_COLS, ID_COL, VERSION_COL
from tillwatch.sources.stores import StoredTable
from tillwatch.sources.workspace import Workspace

STAGING, PRODUCTION = "Staging", "Production"
STAGES = ("None", STAGING, PRODUCTION, "Archived")

_SIGNATURE_SCHEMA = f"{VERSION_COL} bigint, field_no int, direction string, field_name string, field_type string, example_value double"


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version with stored tree nodes. `entry` holds its registry row plus `n_nodes`."""

    entry: Mapping[str, Any]
    nodes: DataFrame

    @property
    def number(self) -> int:
        """The version number."""
        return self.entry[VERSION_COL]

    @property
    def stage(self) -> str:
        """The current stage, one of `STAGES`."""
        return self.entry["current_stage"]

    @cached_property
    def model(self) -> FraudModel:
        """The result of `load`, cached for the lifetime of this object."""
        return self.load()

    def load(self) -> FraudModel:
        """Load this version's forest, with its tuned threshold if set. The model expects unscaled features."""
        threshold = self.entry.get("threshold")
        return FraudModel(
            load_trees(self.nodes),
            threshold=SERVING_THRESHOLD if threshold is None else threshold,
        )


@dataclass(frozen=True)
class ModelRegistry:
    """Model registry for a workspace. Writes go to the workspace's own copy, never to the input tables."""

    workspace: Workspace

    def versions(self) -> DataFrame:
        """Return one row per registered version."""
        return self.workspace.state("model_versions")

    def signatures(self) -> StoredTable:
        """Return the signature table, which has one row per version and input or output field."""
        return self.workspace.table("model_signatures", VERSION_COL)

    def loadable(self) -> list[ModelVersion]:
        """Return the versions that have stored nodes, in ascending version order."""
        return self._highest_first(lit(True))[::-1]

    def highest(self, stage: str) -> ModelVersion | None:
        """Return the latest loadable version in a stage, or None if there is none."""
        return next(
            iter(self._highest_first(col("current_stage") == stage, limit=1)), None
        )

    def serving(self, stage: str = PRODUCTION) -> ModelVersion:
        """Return the latest loadable version in a stage, or raise `ModelError` if there is none."""
        if (version := self.highest(stage)) is None:
            raise ModelError(f"no version in stage {stage} has any nodes")
        return version

    def version(self, number: int) -> ModelVersion:
        """Return the version with the given number, or raise `ModelError` if it is not loadable."""
        if not (matches := self._highest_first(col(VERSION_COL) == number)):
            raise ModelError(f"version {number} is not registered or has no nodes")
        return matches[0]

    def set_stage(self, number: int, stage: str) -> None:
        """Promote, demote or archive a version. Only versions with stored nodes can be promoted to production."""
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {', '.join(STAGES)}")
        self.update(
            self.version(number).number if stage == PRODUCTION else number,
            current_stage=lit(stage),
        )

    def update(self, number: int, **values: Column) -> None:
        """Update columns of a version's row in a single upsert, or raise `ModelError` if it is not registered."""
        version_df = self.versions().filter(col(VERSION_COL) == number)
        if version_df.isEmpty():
            raise ModelError(f"version {number} is not registered")
        self.workspace.state_table("model_versions").upsert(
            version_df.withColumns(values)
        )

    def sign(self, version_numbers: Sequence[int]) -> None:
        """Insert a signature without example values for each given version that has no signature yet."""
        self.signatures().insert_missing(
            self._signature_rows(dict.fromkeys(version_numbers, {}))
        )

    def sign_with_example(self, payments_df: DataFrame) -> DataFrame:
        """Upsert the signature of every loadable version and return all stored signatures.

        Example values come from scoring the lowest-ID payment whose features are all finite.
        """
        input_df = materialize(
            payments_df.filter(all_finite(FEATURE_COLS))
            .orderBy(ID_COL)
            .limit(1)
            .select(*FEATURE_COLS)
        )
        examples = {}
        for version in self.loadable():
            model = version.load()
            scored_row = predict_payments(input_df, model).first()
            examples[version.number] = scored_row.asDict() if scored_row else {}
            model.classifier.release()
        self.signatures().upsert(self._signature_rows(examples))
        return self.signatures().read()

    def register(
        self,
        studies_df: DataFrame,
        order_by: Sequence[str],
        threshold: float | None = None,
    ) -> None:
        """Add a staging version for each unregistered study, assigning version numbers in `order_by` order.

        `studies_df` must have `study_id`, `storage_location` and the quality gate metrics `auc_roc` and `recall_fraud`.
        """
        table = self.workspace.state_table("model_versions")
        registered_df = table.read()
        max_version = registered_df.agg(F.max(VERSION_COL)).first()[0] or 0
        new_df = with_row_number(
            studies_df.join(registered_df, "study_id", "left_anti"),
            [],
            order_by,
            "position",
        )
        table.append(
            new_df.select(
                (col("position") + max_version).alias(VERSION_COL),
                lit(STAGING).alias("current_stage"),
                "study_id",
                "storage_location",
                timestamp_ntz_literal(self.workspace.run_time).alias("created_ts"),
                "auc_roc",
                "recall_fraud",
                lit(threshold).cast("double").alias("threshold"),
            )
        )

    def register_model(self, model: FraudModel, study_df: DataFrame) -> int:
        """Register the single-row `study_df` together with its model and return the version number."""
        self.register(study_df, ["study_id"], model.threshold)
        number = (
            self.versions()
            .join(study_df, "study_id", "left_semi")
            .agg(F.max(VERSION_COL))
            .first()[0]
        )
        self.attach_model(number, model)
        return number

    def attach_model(self, number: int, model: FraudModel) -> None:
        """Store the signature and tree nodes of `model` under a version number, making that version loadable."""
        if model.features != FEATURE_COLS:
            raise ModelError("the registry holds only models of the standard features")
        self.sign([number])
        nodes_df = model.unscaled_nodes(self.workspace.spark)
        versioned_df = nodes_df.select(
            lit(number).cast("bigint").alias(VERSION_COL), "*"
        )
        self.workspace.state_table("model_nodes").upsert(versioned_df)

    def _highest_first(
        self, condition: Column, limit: int | None = None
    ) -> list[ModelVersion]:
        nodes_df = self.workspace.state("model_nodes")
        node_counts_df = nodes_df.groupBy(VERSION_COL).agg(count("*").alias("n_nodes"))
        sorted_df = (
            self.versions()
            .filter(condition)
            .join(node_counts_df, VERSION_COL)
            .orderBy(desc(VERSION_COL))
        )
        rows = sorted_df.take(limit) if limit else sorted_df.collect()
        return [
            ModelVersion(
                row.asDict(),
                nodes_df.filter(col(VERSION_COL) == row[VERSION_COL]).drop(VERSION_COL),
            )
            for row in rows
        ]

    def _signature_rows(self, examples: Mapping[int, Mapping[str, float]]) -> DataFrame:
        records = (
            {
                VERSION_COL: number,
                **field,
                "example_value": example.get(field["field_name"]),
            }
            for number, example in examples.items()
            for field in build_signature(FEATURE_COLS)
        )
        return records_to_df(self.workspace.spark, records, _SIGNATURE_SCHEMA).coalesce(
            1
        )
