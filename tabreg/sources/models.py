"""Save and load fitted price models.

A price model is one :class:`~pyspark.ml.PipelineModel`: the category indexes,
the feature layout and the regression, so a loaded model scores raw cleaned rows
without any other state.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str) -> str:
    """Write ``model`` to ``path``, replacing any model already there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
