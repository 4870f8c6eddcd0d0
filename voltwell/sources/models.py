"""A store of trained models in the shared folder of the cluster.

A model is found again by a fingerprint of what it was trained on, so jobs over the same data share it, and new data
gets a new one.  Models are never overwritten: each training writes a folder of its own, and the index names it last.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell.session import checkpoint_dir
from voltwell.sources.batch import fingerprint, output_folder

_INDEX = "key string, folder string, models array<string>, tables array<string>"


@dataclass
class Trained:
    """Fitted pipelines and the small tables that belong to them."""

    models: dict[str, PipelineModel]
    tables: dict[str, DataFrame] = field(default_factory=dict)


def training_key(purpose: str, inputs: dict[str, DataFrame], settings: dict) -> str:
    """A name for models of one purpose that were trained on equal rows with equal settings."""
    text = json.dumps([purpose, fingerprint(inputs), settings], sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()


def trained_once(spark: SparkSession, key: str, train: Callable[[], Trained]) -> Trained:
    """The models stored under ``key``; ``train`` is called, and its result stored, only if there are none."""
    index = f"{checkpoint_dir(spark).rstrip('/')}/model-index"
    try:
        known = spark.read.schema(_INDEX).parquet(index).where(F.col("key") == key).orderBy("folder").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is None:
        fresh, folder = train(), output_folder(spark, "models")
        for name, model in fresh.models.items():
            model.save(f"{folder}/{name}")
        for name, table in fresh.tables.items():
            table.write.parquet(f"{folder}/{name}")
        row = (key, folder, list(fresh.models), list(fresh.tables))
        spark.createDataFrame([row], _INDEX).coalesce(1).write.mode("append").parquet(index)
        known = {"folder": folder, "models": row[2], "tables": row[3]}
    return Trained({name: PipelineModel.load(f"{known['folder']}/{name}") for name in known["models"]},
                   {name: spark.read.parquet(f"{known['folder']}/{name}") for name in known["tables"]})
