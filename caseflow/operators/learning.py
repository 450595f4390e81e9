"""Supervised models over the reporting mart, built with Spark ML pipelines.

Categorical attributes are indexed (unseen values kept as their own index) and
one-hot encoded; numeric ones pass through with NULLs imputed.  Training and
scoring run as Spark jobs over partitions; the fitted pipeline can be saved and
reloaded with its feature list.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    categorical: tuple
    numeric: tuple = ()

    @property
    def columns(self) -> list:
        return list(self.categorical) + list(self.numeric)


def feature_stages(spec: FeatureSpec) -> list:
    idx = [f"{c}__idx" for c in spec.categorical]
    oh = [f"{c}__oh" for c in spec.categorical]
    stages = [StringIndexer(inputCols=list(spec.categorical), outputCols=idx, handleInvalid="keep"),
              OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep")]
    num = []
    if spec.numeric:
        num = [f"{c}__num" for c in spec.numeric]
        stages.append(Imputer(inputCols=list(spec.numeric), outputCols=num, strategy="median"))
    stages.append(VectorAssembler(inputCols=oh + num, outputCol="features", handleInvalid="keep"))
    return stages


def prepare(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Categoricals as non-NULL text (NULL becomes its own level), numerics as double."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in spec.categorical]
    cols += [F.col(c).cast("double").alias(c) for c in spec.numeric]
    keep = [c for c in df.columns if c not in spec.columns]
    return df.select(*keep, *cols)


def fit(train: DataFrame, spec: FeatureSpec, estimator) -> PipelineModel:
    return Pipeline(stages=feature_stages(spec) + [estimator]).fit(train)


def held_out_by_case_digit(df: DataFrame, digit: str = "0") -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those whose case_no ends in ``digit``."""
    is_test = F.coalesce(F.col("case_no").endswith(digit), F.lit(False))
    return df.where(~is_test), df.where(is_test)
