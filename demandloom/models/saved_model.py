"""Loading a saved boosted-tree model and scoring DataFrames with it.

A model directory contains the tables `model_features` and `tree_nodes`. If it also contains
`category_codes`, the trees split on the encoded values rather than on lists of category values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandloom.arrow_batches import matrix_to_list_column, map_arrow_batches
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.models.trees import Forest, Leaf, Split
from demandloom.operators.encoding import (
    UNSEEN_TARGET_CODE,
    encoded_column_name,
    apply_encoding,
)
from demandloom.operators.joins import collect_bounded
from demandloom.sources.files import exists
from demandloom.sources.tables import read_table, table_path

# The trees are serialised to every task, so their size is checked at load time.
MAX_FEATURES = 10_000
MAX_NODES = 500_000


class MissingFeatureError(ValueError):
    """Raised when the input DataFrame is missing a feature column that the model requires."""


@dataclass(frozen=True)
class FeatureList:
    """The ordered input features of a model."""

    names: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, model_features: DataFrame) -> "FeatureList":
        rows = collect_bounded(model_features, MAX_FEATURES, "model features")
        rows.sort(key=lambda row: row.feature_no)
        categorical = [row.feature for row in rows if row.is_categorical]
        return cls([row.feature for row in rows], categorical)

    def require_in(self, df: DataFrame) -> None:
        available_cols = set(df.columns)
        missing = [name for name in self.names if name not in available_cols]
        if missing:
            raise MissingFeatureError(
                f"the input lacks model features: {', '.join(missing)}"
            )

    def coded_names(self) -> list[str]:
        """Return the feature column names after categorical encoding."""
        return [
            encoded_column_name(name) if name in self.categorical else name
            for name in self.names
        ]


@dataclass(frozen=True)
class SavedModel:
    features: FeatureList
    forest: Forest
    vocabularies: Mapping[str, list[str]]
    codes: DataFrame | None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SavedModel":
        has_codes = exists(spark, table_path(model_dir, "category_codes"))
        return cls.from_tables(
            read_table(spark, model_dir, "model_features"),
            read_table(spark, model_dir, "tree_nodes"),
            read_table(spark, model_dir, "category_codes") if has_codes else None,
        )

    @classmethod
    def from_tables(
        cls,
        model_features: DataFrame,
        tree_nodes: DataFrame,
        codes: DataFrame | None = None,
    ) -> "SavedModel":
        features = FeatureList.of(model_features)
        nodes = collect_bounded(tree_nodes, MAX_NODES, "tree nodes")
        vocabulary_features = features.categorical if codes is None else []
        vocabularies = {
            name: _get_split_categories(nodes, name) for name in vocabulary_features
        }
        return cls(
            features, _build_forest(nodes, features, vocabularies), vocabularies, codes
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, `raw_pred` (sum of tree outputs) and `predicted` (clipped at 0)."""
        scored = self._apply(df, keep_cols, "raw_pred double", _predict_batch)
        return scored.withColumn("predicted", clip_at_zero("raw_pred"))

    def score_by_stage(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `stages`, the unclipped prediction after each boosting stage."""
        return self._apply(
            df, keep_cols, "stages array<double>", _predict_batch_by_stage
        )

    def explain(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `contributions`, the SHAP values in feature order.

        The contributions plus `base_value`, the model's mean output, sum to `raw_pred`.
        `strongest_first` lists their indices by descending magnitude, with ties in feature order.
        """
        added_schema = (
            "contributions array<double>, strongest_first array<int>, raw_pred double"
        )
        explained = self._apply(df, keep_cols, added_schema, _explain_batch)
        return explained.withColumn("base_value", F.lit(self.forest.base_value))

    def _apply(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        added_schema: str,
        evaluate: Callable[[Forest, np.ndarray], list[pa.Array]],
    ) -> DataFrame:
        self.features.require_in(df)
        input_cols, forest, vocabularies = (
            self.features.names,
            self.forest,
            self.vocabularies,
        )
        if self.codes is not None:
            df = apply_encoding(
                df, self.codes, self.features.categorical, UNSEEN_TARGET_CODE
            )
            input_cols = self.features.coded_names()

        def evaluate_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            columns = [
                _encode_feature(batch[name], vocabularies.get(name))
                for name in input_cols
            ]
            return evaluate(forest, np.array(columns, dtype=np.float64))

        return map_arrow_batches(
            df, evaluate_batch, inputs=input_cols, keep=keep_cols, adds=added_schema
        )


def _predict_batch(forest: Forest, batch: np.ndarray) -> list[pa.Array]:
    return [pa.array(forest.predict(batch))]


def _predict_batch_by_stage(forest: Forest, batch: np.ndarray) -> list[pa.Array]:
    return [matrix_to_list_column(forest.predict_by_stage(batch).T)]


def _explain_batch(forest: Forest, batch: np.ndarray) -> list[pa.Array]:
    contributions = np.ascontiguousarray(forest.contributions(batch).T)
    order = np.argsort(-np.abs(contributions), kind="stable").astype(np.int32)
    return [
        matrix_to_list_column(contributions),
        matrix_to_list_column(order),
        *_predict_batch(forest, batch),
    ]


def _encode_feature(column: pa.Array, vocabulary: list[str] | None) -> np.ndarray:
    if vocabulary is not None:
        indices = pc.index_in(column, pa.array(vocabulary, column.type)).fill_null(-1)
        column = pc.if_else(column.is_valid(), indices, None)
    return column.to_numpy(zero_copy_only=False)


def _get_split_categories(nodes: Sequence[Row], feature: str) -> list[str]:
    splits = [node for node in nodes if node.feature == feature]
    return sorted({value for split in splits for value in split.left_values})


def _build_forest(
    nodes: Sequence[Row], features: FeatureList, vocabularies: Mapping[str, list[str]]
) -> Forest:
    nodes_by_key = {node.node_key: node for node in nodes}
    category_indices = {
        name: {value: index for index, value in enumerate(values)}
        for name, values in vocabularies.items()
    }

    def build_subtree(node: Row) -> Split | Leaf:
        if node.is_leaf:
            return Leaf(node.leaf_value, node.cover)
        left_categories = None
        if node.feature in category_indices:
            left_categories = np.zeros(
                len(category_indices[node.feature]) + 1, dtype=bool
            )
            left_categories[
                [category_indices[node.feature][value] for value in node.left_values]
            ] = True
        left = build_subtree(nodes_by_key[node.left_key])
        right = build_subtree(nodes_by_key[node.right_key])
        return Split(
            feature=features.names.index(node.feature),
            threshold=node.threshold,
            left_categories=left_categories,
            null_goes_left=node.null_goes_left,
            left=left,
            right=right,
            cover=left.cover + right.cover,
        )

    roots = sorted(
        (node for node in nodes if node.node_depth == 0), key=lambda node: node.tree_no
    )
    return Forest([build_subtree(root) for root in roots])
