"""Model selection for the built-in queries through Spark configuration."""

from __future__ import annotations

import logging
import pkgutil
from collections.abc import Callable

from pyspark.sql import SparkSession

from callsift.models.client import Model

MODEL_CONFIG_KEY = "spark.callsift.model"

_log = logging.getLogger(__name__)


def get_configured_model(spark: SparkSession) -> Model | None:
    """Return the :class:`Model` configured as ``package.module:attribute``, or None if unset."""
    import_path = spark.conf.get(MODEL_CONFIG_KEY, None)
    if not import_path:
        return None
    model = pkgutil.resolve_name(import_path)
    if not isinstance(model, Model):
        raise TypeError(
            f"{MODEL_CONFIG_KEY} must name a Model, but {import_path} is {type(model).__name__}"
        )
    return model


def get_model_or_fallback(
    spark: SparkSession, fallback_factory: Callable[[], Model]
) -> Model:
    """Return the configured model, or an offline fallback with a warning that it is a mock."""
    model = get_configured_model(spark)
    if model is None:
        model = fallback_factory()
        _log.warning(
            "%s is not set, so the offline stand-in %r answers",
            MODEL_CONFIG_KEY,
            model.name,
        )
    return model
