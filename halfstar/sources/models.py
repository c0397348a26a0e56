"""Save and load fitted models, so that other jobs can score without the training data.

A saved model is one version of a `VersionedFolder`: a Parquet table per effect, and a manifest
with `mu`, `lam` and each table's key and size.
"""

from dataclasses import asdict

from pyspark.sql import SparkSession

from halfstar.operators.model import Effect, EffectsModel
from halfstar.scale.scratch import SizedTable
from halfstar.sources.versions import VersionContent, Version, VersionedFolder


def save_model(spark: SparkSession, model: EffectsModel, folder: str) -> Version:
    """Atomically publish the model as the folder's latest version."""
    return VersionedFolder(spark, folder).publish(model_to_content(model))


def load_model(spark: SparkSession, folder: str) -> EffectsModel:
    """Load the latest model saved in the folder."""
    latest = VersionedFolder(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"no model has been stored in {folder}")
    return model_from_version(latest)


def model_to_content(model: EffectsModel) -> VersionContent:
    effects = [
        {"effect": asdict(effect), "n_rows": table.n_rows, "n_bytes": table.n_bytes}
        for effect, table in model.tables.items()
    ]
    return VersionContent(
        tables={effect.name: model.table(effect) for effect in model.tables},
        facts={
            "mu": model.mu,
            "lam": model.lam,
            "n_train": model.n_train,
            "effects": effects,
        },
    )


def model_from_version(version: Version) -> EffectsModel:
    metadata, tables = version.facts, {}
    for entry in metadata["effects"]:
        effect = Effect(**entry["effect"])
        tables[effect] = SizedTable(
            version.read(effect.name), entry["n_rows"], entry["n_bytes"]
        )
    return EffectsModel(metadata["mu"], metadata["lam"], metadata["n_train"], tables)
