"""How likely a stock is to close limit-up at its next bar.

A logistic regression over what the enriched table says of a bar. It is learned
on bars before a split date and kept as a stored model, so that later sessions
are scored without learning again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.operators.signals import series_window

#: Limit-up runs of this many bars or more count as equally long.
LONGEST_RUN = 6
AVERAGES = ("ma5", "ma20", "ma60", "ema12", "ema50")
#: Weight of the two made rows that keep the fit defined where bars show one outcome or none.
PRIOR_WEIGHT = 1e-3


def _features() -> dict[str, Column]:
    """Numbers between -1 and 1 that are never NULL or NaN; 0 where an indicator is missing."""
    bounded = lambda x: F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.nanvl(x, F.lit(0.0)))), F.lit(0.0))
    runs = {f"run_{n}": (F.least("rise_limit_count", F.lit(LONGEST_RUN)) == n).cast("double") for n in range(1, LONGEST_RUN + 1)}
    return {
        **{name: F.coalesce(run, F.lit(0.0)) for name, run in runs.items()},
        "falling": F.coalesce(F.col("fall_limit").cast("double"), F.lit(0.0)),
        "move": bounded(F.col("pct_chg") / 10),
        "strength": bounded(F.col("rsi1") / 50 - 1),
        "range": bounded((F.col("high") - F.col("low")) / F.col("close") * 5),
        **{f"over_{c}": bounded(F.when(F.col(c) != 0, F.col("close") / F.col(c) - 1)) for c in AVERAGES},
    }


def labelled_bars(enriched: DataFrame) -> DataFrame:
    """Every bar's features, with date and limit-up flag (``y``) of the next bar; both NULL on the latest one."""
    following = {"next_date": F.lead("trade_date").over(series_window()), "y": F.lead("rise_limit").over(series_window())}
    return enriched.withColumns(following).select("ts_code", "trade_date", "next_date", "y", *[c.alias(n) for n, c in _features().items()])


def learn(labelled: DataFrame, split: dt.date) -> PipelineModel:
    """A model of the bars whose next bar is dated before ``split``; without any, it says 0.5 of every bar."""
    names = list(_features())
    known = labelled.where(F.col("next_date") < F.lit(split)).select(*names, F.col("y").cast("double").alias("y"), F.lit(1.0).alias("weight"))
    made = labelled.sparkSession.createDataFrame([(*[0.0] * len(names), y, PRIOR_WEIGHT) for y in (0.0, 1.0)], known.schema)
    regression = LogisticRegression(labelCol="y", weightCol="weight", probabilityCol="chance")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), regression]).fit(known.union(made))


def score(model: PipelineModel, labelled: DataFrame, split: dt.date) -> DataFrame:
    """The chance ``p`` of a limit-up close at the next bar, for every bar from ``split`` on, beside the outcome ``y``."""
    later = labelled.where(F.col("trade_date") >= F.lit(split))
    return model.transform(later).select("ts_code", "trade_date", vector_to_array("chance")[1].alias("p"), "y")
