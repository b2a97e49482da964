"""Save and load fitted models so that later batches of a corpus are scored consistently."""

from __future__ import annotations

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillhouse.llm.language import LanguageModel
from tillhouse.llm.quality import QualityModel
from tillhouse.sources import files

Model = TypeVar("Model", LanguageModel, QualityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model as a single .npz file on any Spark-supported file system. Fails if `path` already exists."""
    if files.glob_exists(spark, path):
        raise FileExistsError(path)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    files.write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model of type `model_class`. Pickle is disabled, so loading cannot execute code."""
    with np.load(
        io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False
    ) as arrays:
        if set(arrays) != {field.name for field in fields(model_class)}:
            raise ValueError(f"{path} holds no {model_class.__name__}")
        values = dict(arrays)
    if model_class is LanguageModel:
        values["languages"] = tuple(values["languages"].tolist())
    return model_class(**values)
