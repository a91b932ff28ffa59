"""Model persistence using JSON, Parquet and MLlib's native format."""

from pyspark.sql import SparkSession

from hearthline.functions.keys import MANIFEST_FILE, METADATA_FILE
from hearthline.models.base import Model
from hearthline.models.features import write_manifest
from hearthline.models.linear import LinearModel
from hearthline.models.mllib import MllibModel
from hearthline.models.sparse_trees import SparseForest
from hearthline.sources.files import (
    join_path,
    exists,
    read_json_document,
    write_json_document,
)

MODEL_FILE = "model.json"
WITHDRAWN = "withdrawn"

_MODEL_CLASSES = {
    model_cls.kind: model_cls for model_cls in (LinearModel, MllibModel, SparseForest)
}


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Save a model. The JSON file references the other artifacts, so it is written last."""
    state = model.export(model_dir)
    write_json_document(
        spark, join_path(model_dir, MODEL_FILE), {"kind": model.kind, "state": state}
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a saved model of any supported type."""
    if not exists(spark, join_path(model_dir, MODEL_FILE)):
        raise FileNotFoundError(f"There is no saved model in {model_dir}")
    document = read_json_document(spark, join_path(model_dir, MODEL_FILE))
    if document["kind"] == WITHDRAWN:
        raise FileNotFoundError(
            f"There is no saved model in {model_dir}: it was withdrawn"
        )
    return _MODEL_CLASSES[document["kind"]].restore(spark, model_dir, document["state"])


def withdraw_model(spark: SparkSession, model_dir: str) -> None:
    """Write tombstones marking the model as withdrawn until another is saved in its place."""
    write_json_document(spark, join_path(model_dir, MODEL_FILE), {"kind": WITHDRAWN})
    write_json_document(spark, join_path(model_dir, METADATA_FILE), {WITHDRAWN: True})


def save_bundle(
    spark: SparkSession, model: Model, model_dir: str, metadata: dict
) -> None:
    """Save a model with its column manifest and metadata, then verify that the files exist."""
    write_manifest(spark, join_path(model_dir, MANIFEST_FILE), model.locations)
    write_json_document(spark, join_path(model_dir, METADATA_FILE), metadata)
    save_model(spark, model, model_dir)
    for name in (MODEL_FILE, MANIFEST_FILE, METADATA_FILE):
        if not exists(spark, join_path(model_dir, name)):
            raise FileNotFoundError(f"{name} is missing from {model_dir} after saving")
