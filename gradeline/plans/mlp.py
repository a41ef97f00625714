"""Jobs that score labelled images with a saved multilayer checkpoint.

Unless given, the checkpoint is the smallest mlp run_id with saved tensors,
at its latest saved epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import evaluation as ev
from gradeline.operators import full_batch
from gradeline.operators import images as im
from gradeline.operators import models as md
from gradeline.operators import saved_models as sv
from gradeline.operators import scoring as sc
from gradeline.operators.flowers import class_dictionary, class_labels
from gradeline.operators.training import unflatten
from gradeline.plans.images import IMAGE_ROOT, kept_images, labelled_examples
from gradeline.session import scratch_path
from gradeline.sources.tables import read_table

# Values of one image: 32 x 32 pixels in three colours.
IMAGE_VALUES = 3072
# Hidden units of the network that learns from all training images together, and its L-BFGS steps.
HIDDEN_UNITS, FIT_ROUNDS = 32, 25


def _model(spark, root, run_id, epoch):
    tensors = read_table(spark, root, "checkpoint_tensors")
    runs = read_table(spark, root, "training_runs")
    if run_id is None:
        run_id, latest = md.pick_checkpoint(tensors, runs, "mlp")
        epoch = latest if epoch is None else epoch
    run = md.run_config(runs, run_id)
    relu = True if run["output_relu"] is None else bool(run["output_relu"])
    return md.load_mlp(tensors, run_id, epoch), relu


def scored_images(spark: SparkSession, root: str, split: str = "test", run_id=None, epoch=None,
                  image_root: str = IMAGE_ROOT) -> DataFrame:
    """Examples of a split with the network's ``outputs``."""
    layers, relu = _model(spark, root, run_id, epoch)
    ex = labelled_examples(spark, root, image_root, split)
    return sc.score_mlp(ex, layers, relu, keep=["origin", "label"])


def score_mlp(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Ten outputs of the network for every labelled test image."""
    return scored_images(spark, root, "test", run_id, epoch)


def classify_argmax(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Predicted class (lowest index of the largest output) and correctness per test image."""
    return sc.classify_argmax(scored_images(spark, root, "test", run_id, epoch)).select(
        "origin", "label", "prediction", "is_correct")


def softmax_cross_entropy(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Per-image softmax cross-entropy on the test split."""
    return sc.softmax_loss(scored_images(spark, root, "test", run_id, epoch)).select("origin", "label", "loss")


def confusion_matrix(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Counts of true against predicted class on test images, all 10 x 10 cells."""
    labels = class_labels(class_dictionary(read_table(spark, root, "class_names"), "images"))
    return ev.confusion_matrix(sc.classify_argmax(scored_images(spark, root, "test", run_id, epoch)), labels)


def mlp_gradient(spark: SparkSession, root: str, run_id=None, epoch=None,
                 image_root: str = IMAGE_ROOT) -> DataFrame:
    """Mean softmax cross-entropy gradient of every parameter over the training images."""
    layers, relu = _model(spark, root, run_id, epoch)
    ex = labelled_examples(spark, root, image_root, "train")
    return sc.mlp_gradient(ex, layers, relu)


def evaluate_image_checkpoints(spark: SparkSession, root: str, out: str | None = None,
                               image_root: str = IMAGE_ROOT) -> DataFrame:
    """Examples, mean loss and accuracy of every saved image model on training and test images.

    Confusion counts per run, epoch and split are written below ``out``, empty
    cells included. Checkpoints that lack a weight or bias row are left out.
    """
    out = out or scratch_path(spark, "image-checkpoints")
    tensors = read_table(spark, root, "checkpoint_tensors")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "mlp")
    labels = class_labels(class_dictionary(read_table(spark, root, "class_names"), "images"))
    models = sv.complete_models(tensors, runs, IMAGE_VALUES).checkpoint()
    counts = sv.confusion_of_models(kept_images(spark, root, image_root), tensors, models)
    cells = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for s in ("train", "test") for a in labels for b in labels])
    key = ["run_id", "epoch", "split", "label", "prediction"]
    models.select("run_id", "epoch", F.inline(cells)).join(counts, key, "left").select(
        *key, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("loss", F.lit(0.0)).alias("loss")).write.parquet(f"{out}/confusion")
    right = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
    return spark.read.parquet(f"{out}/confusion").groupBy("run_id", "epoch", "split").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum("loss"), F.sum("n")).alias("loss"),
        F.try_divide(right * F.lit(100.0), F.sum("n")).alias("accuracy"))


def classify_images(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT, out: str | None = None) -> DataFrame:
    """The most likely class of every 32x32 image, from a network that learned from all training images together.

    An image needs no class folder to be classified; ``label`` is null for those that
    aren't filed as ``{split}/{class}/{file}``. Pixels are decoded once, into ``out``.
    """
    out = out or scratch_path(spark, "image-pixels")
    classes = class_dictionary(read_table(spark, root, "class_names"), "images")
    fits = (F.col("height") == im.IMAGE_SIZE) & (F.col("width") == im.IMAGE_SIZE) & F.col("n_channels").isin(1, 3, 4)
    placed = im.placed(read_table(spark, root, "image_objects").filter(fits), classes, image_root)
    im.normalize_pixels(placed, keep=["origin", "split", "label"]).write.parquet(out)
    images = spark.read.parquet(out)
    train = images.filter("split = 'train' and label is not null").select(F.col("pixels").alias("features"), "label")
    widths = [IMAGE_VALUES, HIDDEN_UNITS, max(class_labels(classes), default=0) + 1]
    fitted = full_batch.fit_network(train, widths, rounds=FIT_ROUNDS)
    layers = [md.Layer(w, b) for w, b in unflatten(fitted, widths)]
    scored = sc.classify_argmax(sc.score_mlp(images, layers, output_relu=False, keep=["origin", "label"]))
    top = F.array_max("outputs")
    p = 1 / F.aggregate("outputs", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    names = F.broadcast(classes.select(F.col("label").alias("prediction"), "class_name"))
    return scored.withColumn("p", p).join(names, "prediction", "left").select("origin", "label", "prediction", "class_name", "p")
