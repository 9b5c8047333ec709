"""A per-cell flood classifier learnt from the feature stack, with the benchmark map as label.

The model is a logistic regression over the eight normalised channels,
fitted with Spark ML (distributed L-BFGS: every iteration is one pass of
partial sums over the training cells, so training scales with the cluster).
Classes are weighted to balance them, because flooded cells are rare and an
unweighted fit would rather call every cell dry.

Tiles are split, not cells: tiles at even positions in tile_id order train,
the others are held out, so neighbouring cells never sit on both sides.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deluge.operators.features import FEATURE_COLUMNS

CLIP = 1e-7


def tile_positions(stack: DataFrame) -> DataFrame:
    """(tile_id, pos): 0-based position of each tile in tile_id order.

    A distributed sort and ``zipWithIndex`` (one count per partition), so no
    single task sees all tile ids.
    """
    ids = stack.select("tile_id").distinct().orderBy("tile_id")
    spark = stack.sparkSession
    rdd = ids.rdd.zipWithIndex().map(lambda t: (t[0][0], int(t[1])))
    return spark.createDataFrame(rdd, "tile_id string, pos long")


def split_by_tile(stack: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, held_out) labelled cells: stack rows with a non-null ``label``, split by tile position.

    The labels are as many as the cells, however small their files look, and so are never broadcast.
    """
    lab = labels.where(F.col("label").isNotNull()).select("tile_id", "row", "col", F.col("label").cast("double"))
    pos = tile_positions(stack)
    cells = stack.join(lab.hint("merge"), ["tile_id", "row", "col"]).join(pos, "tile_id")
    even = F.col("pos") % 2 == 0
    return cells.where(even).drop("pos"), cells.where(~even).drop("pos")


def _features(df: DataFrame) -> DataFrame:
    """The channels with NaN (Box-Cox of a negative value) read as 0, as the model's input."""
    return df.select(*[c for c in df.columns if c not in FEATURE_COLUMNS],
                     *[F.nanvl(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])


def fit(train: DataFrame, max_iter: int = 100, reg: float = 1e-4) -> PipelineModel:
    """Fit the class-balanced logistic model on labelled training cells."""
    counts = train.agg(F.count("*").alias("n"), F.sum("label").alias("pos")).first()
    n, pos = int(counts["n"]), float(counts["pos"] or 0.0)
    if n == 0:
        raise ValueError("no labelled training cells")
    neg = n - pos
    w_pos = n / (2.0 * pos) if pos > 0 else 1.0
    w_neg = n / (2.0 * neg) if neg > 0 else 1.0
    weighted = _features(train).withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
                            regParam=reg, standardization=True, family="binomial")
    data = assembler.transform(weighted).select("features", "label", "weight").persist()
    try:
        model = lr.fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[assembler, model])


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, stack: DataFrame, digits: int = 9) -> DataFrame:
    """Stack rows with ``score``, the flood probability, rounded so reruns agree to the last digit."""
    out = model.transform(_features(stack))
    p = F.round(vector_to_array(F.col("probability"))[1], digits)
    return out.withColumn("score", p).drop("features", "rawPrediction", "probability", "prediction")


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """One row: soft IoU, cross-entropy, accuracy, CSI of the model and CSI of the low-fidelity map.

    ``scored`` holds held-out cells with score, flooded, label and
    low_fidelity; all figures come from one aggregation with map-side
    partial sums.
    """
    p = F.least(F.greatest(F.col("score"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col("label")
    hit = F.col("flooded")
    lf = F.col("low_fidelity").cast("int")
    yi = y.cast("int")
    n = lambda c: F.count(F.when(c, 1))
    sums = scored.agg(
        F.count("*").alias("cells"),
        F.sum(F.col("score") * y).alias("inter"), F.sum("score").alias("sp"), F.sum(y).alias("sy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("cross_entropy"),
        F.avg((hit == yi).cast("double")).alias("accuracy"),
        n((hit == 1) & (yi == 1)).alias("tp"), n((hit == 1) & (yi == 0)).alias("fp"),
        n((hit == 0) & (yi == 1)).alias("fn"),
        n((lf == 1) & (yi == 1)).alias("lf_tp"), n((lf == 1) & (yi == 0)).alias("lf_fp"),
        n((lf == 0) & (yi == 1)).alias("lf_fn"))
    soft_iou = F.try_divide(F.col("inter"), F.col("sp") + F.col("sy") - F.col("inter"))
    csi = lambda tp, fp, fn: F.try_divide(F.col(tp).cast("double"), F.col(tp) + F.col(fp) + F.col(fn))
    return sums.select("cells", soft_iou.alias("soft_iou"), "cross_entropy", "accuracy",
                       csi("tp", "fp", "fn").alias("csi"), csi("lf_tp", "lf_fp", "lf_fn").alias("csi_low_fidelity"))
