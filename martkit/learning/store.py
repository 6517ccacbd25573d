"""Persist fitted MLlib pipelines. A new model becomes current only after it is fully saved."""

import uuid

from pyspark.ml import PipelineModel

from martkit.sources.files import Journal, Location


def save_model(model: PipelineModel, location: Location) -> None:
    folder = f"model-{uuid.uuid4().hex}"
    model.save((location / folder).path)
    Journal(location).append({"folder": folder})


def load_model(location: Location) -> PipelineModel:
    latest = Journal(location).latest()
    if latest is None:
        raise FileNotFoundError(f"no model is stored at {location.path}")
    return PipelineModel.load((location / latest["folder"]).path)
