"""Image-table jobs: ingest with quarantine, duplicate detection, channel statistics,
normalisation, gray flattening, face crops, augmentation, convolution features,
face identification, mini-batches and image classifiers.

Every job takes ``(spark, root)`` where ``root`` holds ``images.parquet`` (and
``face_boxes.parquet`` for faces).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import sql_unit_hash, unit_hash
from tablewright.operators import images as img
from tablewright.operators.linalg import leading_components
from tablewright.operators.relational import broadcast_if_small
from tablewright.operators.sampling import minibatches
from tablewright.operators.similarity import blocked_top_k
from tablewright.session import work_dir
from tablewright.sources.tables import read_table, write_csv, write_metrics, write_table

# Fixed 3 x 3 kernels for convolution features: horizontal and vertical Sobel, Laplacian, box blur.
CONV_KERNELS = np.array([
    [[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]],
    [[-1, -2, -1], [0, 0, 0], [1, 2, 1]],
    [[0, 1, 0], [1, -4, 1], [0, 1, 0]],
    [[1 / 9, 1 / 9, 1 / 9], [1 / 9, 1 / 9, 1 / 9], [1 / 9, 1 / 9, 1 / 9]],
], dtype=np.float64)
BATCH_SIZE, EPOCHS = 64, 3
GD_EPOCHS, GD_RATE = 1000, 0.0001
HOLDOUT = 0.25


def images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "images")


def valid(spark: SparkSession, root: str) -> DataFrame:
    return images(spark, root).where(img.is_valid())


VALID_SQL = "octet_length(pixels) = height * width * channels"


# ---------------------------------------------------------------- ingest and duplicates

def image_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed image table: class from the folder path (else the label), indexed in sorted order
    per collection; truncated blobs are quarantined. Both tables are written."""
    df = images(spark, root)
    out_dir = work_dir(spark, "image_ingest")
    write_table(df.where(~img.is_valid()).withColumn("reason", F.lit("blob length differs from shape")),
                f"{out_dir}/quarantine")
    parts = F.split("path", "/")
    good = df.where(img.is_valid()).withColumn(
        "class_name", F.when(F.size(parts) >= 4, F.element_at(parts, -2)).otherwise(F.col("label")))
    classes = good.select("collection", "class_name").where(F.col("class_name").isNotNull()).distinct()
    per_collection = Window.partitionBy("collection").orderBy("class_name")  # distinct classes only
    classes = classes.withColumn("class_index", (F.row_number().over(per_collection) - 1).cast("int"))
    typed = good.join(broadcast_if_small(classes), ["collection", "class_name"], "left")
    typed = write_table(typed.drop("pixels").select("image_id", "collection", "split", "class_name", "class_index",
                                                   "path", "label", "height", "width", "channels", "captured_at"),
                        f"{out_dir}/typed")
    return typed.select("image_id", "collection", "split", "class_name", "class_index")


IMAGE_INGEST_SQL = f"""
WITH g AS (SELECT *, CASE WHEN len(string_split(path, '/')) >= 4 THEN string_split(path, '/')[-2] ELSE label END AS class_name
           FROM images WHERE {VALID_SQL}),
c AS (SELECT collection, class_name, (row_number() OVER (PARTITION BY collection ORDER BY class_name) - 1)::INT AS class_index
      FROM (SELECT DISTINCT collection, class_name FROM g WHERE class_name IS NOT NULL))
SELECT image_id, collection, split, class_name, class_index FROM g LEFT JOIN c USING (collection, class_name)
"""


def image_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pictures stored more than once (same collection, shape and bytes) with their group.

    Copies are grouped on a SHA-256 digest of the bytes plus the shape, so only
    digests move in the shuffle, never the blobs.
    """
    df = valid(spark, root).withColumn("_d", F.sha2("pixels", 256))
    keys = ["collection", "height", "width", "channels", "_d"]
    groups = df.groupBy(*keys).agg(F.min("image_id").alias("group_id"), F.count("*").cast("int").alias("group_size"),
                                   F.array_sort(F.collect_set("split")).alias("splits"))
    groups = groups.where(F.col("group_size") > 1)
    return df.select("image_id", *keys).join(groups, keys).select("image_id", "group_id", "group_size", "splits")


IMAGE_DUPLICATES_SQL = f"""
WITH v AS (SELECT * FROM images WHERE {VALID_SQL}),
g AS (SELECT collection, height, width, channels, pixels, min(image_id) AS group_id, count(*)::INT AS group_size,
             list_sort(list_distinct(list(split))) AS splits FROM v GROUP BY ALL HAVING count(*) > 1)
SELECT v.image_id, g.group_id, g.group_size, g.splits FROM v JOIN g USING (collection, height, width, channels, pixels)
"""


# ---------------------------------------------------------------- statistics and normalisation

def channel_statistics(df: DataFrame) -> DataFrame:
    """Per (collection, channel): n_values, mean and population sd of bytes / 255, from exact sums."""
    sums = img.channel_sums(df)
    n, s, ss = F.col("n"), F.col("s"), F.col("ss")
    var = (n * ss - s * s).cast("double") / (n.cast("double") * n.cast("double")) / F.lit(255.0 * 255.0)
    return sums.select("collection", "channel", n.cast("bigint").alias("n_values"),
                       (s.cast("double") / n.cast("double") / F.lit(255.0)).alias("mean"),
                       F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))


def image_channel_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population sd of scaled pixel values per collection and channel (train images)."""
    return channel_statistics(valid(spark, root).where(F.col("split") == "train"))


IMAGE_CHANNEL_STATISTICS_SQL = f"""
WITH v AS (SELECT collection, channels, hex(pixels) AS hx, unnest(range(octet_length(pixels))) AS i
           FROM images WHERE split = 'train' AND {VALID_SQL}),
b AS (SELECT collection, (i % channels)::INT AS channel, ('0x' || substr(hx, 2 * i + 1, 2))::INT / 255.0 AS x FROM v)
SELECT collection, channel, count(*) AS n_values, avg(x) AS mean, stddev_pop(x) AS std FROM b GROUP BY ALL
"""


def _byte_sql(offset: str) -> str:
    return f"('0x' || substr(hx, 2 * ({offset}) + 1, 2))::INT::DOUBLE"


IMAGE_GRAYSCALE_FLATTEN_SQL = f"""
WITH v AS (SELECT image_id, height, width, channels, hex(pixels) AS hx, unnest(range(height * width)) AS p
           FROM images WHERE {VALID_SQL}),
g AS (SELECT image_id, height, width, p,
        CASE WHEN channels = 3 THEN (0.299 * {_byte_sql('3 * p')} + 0.587 * {_byte_sql('3 * p + 1')}
                                     + 0.114 * {_byte_sql('3 * p + 2')}) / 255.0
             ELSE {_byte_sql('p')} / 255.0 END AS x FROM v)
SELECT image_id, list(x ORDER BY p) AS gray, height, width FROM g GROUP BY image_id, height, width
"""


def normalized(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Channel-first values of ``df``, standardised by the channel statistics of each collection in ``reference``."""
    stats_rows = channel_statistics(reference).collect()  # collections x channels
    stats: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for coll in {r["collection"] for r in stats_rows}:
        rows = sorted((r for r in stats_rows if r["collection"] == coll), key=lambda r: r["channel"])
        stats[coll] = (np.array([r["mean"] for r in rows]), np.array([r["std"] for r in rows]))
    return df.select("image_id", img.standardized_udf(stats).alias("values"), "height", "width", "channels")


def image_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Channel-first values standardised by the collection's training channel statistics."""
    df = valid(spark, root)
    return normalized(df, df.where(F.col("split") == "train"))


IMAGE_NORMALIZATION_SQL = f"""
WITH st AS ({IMAGE_CHANNEL_STATISTICS_SQL}),
v AS (SELECT image_id, collection, height, width, channels, hex(pixels) AS hx, unnest(range(octet_length(pixels))) AS p
      FROM images WHERE {VALID_SQL}),
x AS (SELECT image_id, collection, height, width, channels, p % channels AS ch, p // channels AS pix,
             ('0x' || substr(hx, 2 * p + 1, 2))::INT / 255.0 AS b FROM v)
SELECT image_id, list(CASE WHEN st.std IS NULL OR st.std = 0 THEN 0.0 ELSE (b - st.mean) / st.std END
                      ORDER BY ch * height * width + pix) AS "values", height, width, channels
FROM x LEFT JOIN st ON st.collection = x.collection AND st.channel = x.ch
GROUP BY image_id, height, width, channels
"""


def image_grayscale_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One gray channel per valid image, flattened row-major, in [0, 1]."""
    return valid(spark, root).select("image_id", img.gray_udf().alias("gray"), "height", "width")


# ---------------------------------------------------------------- faces

def face_crop_table(spark: SparkSession, root: str) -> DataFrame:
    faces = valid(spark, root).where(F.col("collection") == "faces")
    boxes = read_table(spark, root, "face_boxes").dropDuplicates(["image_id", "box_no"])
    counts = boxes.groupBy("image_id").agg(F.count("*").cast("int").alias("n_boxes"))
    joined = faces.join(boxes, "image_id").join(counts, "image_id")
    cropped = joined.withColumn("_c", img.crop_udf())
    out = cropped.select("image_id", "box_no", "label", "split", "n_boxes", (F.col("n_boxes") == 1).alias("for_training"),
                         "_c.crop_width", "_c.crop_height", "_c.pixels")
    return out.where((F.col("crop_width") > 0) & (F.col("crop_height") > 0))


def face_crops(spark: SparkSession, root: str) -> DataFrame:
    """Clipped face crops; images with exactly one box are marked for training."""
    return face_crop_table(spark, root).select("image_id", "box_no", "label", "n_boxes", "for_training",
                                               "crop_width", "crop_height", "pixels")


FACE_CROPS_SQL = f"""
WITH f AS (SELECT * FROM images WHERE collection = 'faces' AND {VALID_SQL}),
b AS (SELECT DISTINCT image_id, box_no, x, y, w, h FROM face_boxes),
nb AS (SELECT image_id, count(*)::INT AS n_boxes FROM b GROUP BY 1),
k AS (SELECT f.image_id, b.box_no, f.label, nb.n_boxes, f.width AS iw, f.channels AS nc, hex(f.pixels) AS hx,
             greatest(b.x, 0) AS c0, least(f.width, b.x + b.w) AS c1, greatest(b.y, 0) AS r0, least(f.height, b.y + b.h) AS r1
      FROM f JOIN b USING (image_id) JOIN nb USING (image_id)),
rr AS (SELECT *, unnest(range(r0, r1)) AS r FROM k WHERE c1 > c0 AND r1 > r0),
px AS (SELECT *, unnest(range(c0, c1)) AS c FROM rr)
SELECT image_id, box_no, label, n_boxes, n_boxes = 1 AS for_training, (c1 - c0)::INT AS crop_width,
  (r1 - r0)::INT AS crop_height, unhex(string_agg(substr(hx, 2 * ((r * iw + c) * nc) + 1, 2 * nc), '' ORDER BY r, c)) AS pixels
FROM px GROUP BY image_id, box_no, label, n_boxes, c0, c1, r0, r1
"""


def face_identification(spark: SparkSession, root: str) -> DataFrame:
    """Name each probe face by the nearest gallery face under chi-square distance of gridded LBP
    histograms. The gallery is the single-face training images outside a hashed quarter; every
    other crop is a probe."""
    crops = face_crop_table(spark, root).withColumn("vector", img.lbp_udf()).withColumn(
        "crop_id", F.concat_ws(":", F.col("image_id").cast("string"), F.col("box_no").cast("string"))).cache()
    in_gallery = (F.col("for_training") & (F.col("split") == "train") & (unit_hash("image_id") >= HOLDOUT))
    gallery = crops.where(in_gallery)
    probes = crops.where(~in_gallery)
    nn = blocked_top_k(probes, gallery, 1, "chi2", query_id="crop_id", corpus_id="crop_id")
    names = gallery.select(F.col("crop_id").alias("neighbour_id"), F.col("label").alias("predicted"))
    out = probes.select("crop_id", "image_id", "box_no", "label").join(nn, "crop_id", "left").join(
        names, "neighbour_id", "left")
    return out.select("image_id", "box_no", "label", "predicted", F.col("score").alias("distance"),
                      (F.col("label") == F.col("predicted")).alias("correct"))


# ---------------------------------------------------------------- augmentation and features

CROP_PAD, MAX_TURN = 4, 20


def image_rotation_and_crop(spark: SparkSession, root: str) -> DataFrame:
    """Training sign images turned by up to 20 degrees, and small colour images shifted by up to four
    pixels over mirrored edges. Angle and shift depend on the image's id alone."""
    df = valid(spark, root).where((F.col("split") == "train") & F.col("collection").isin("signs", "cifar")
                                  & (F.least("height", "width") > CROP_PAD)).dropDuplicates(["image_id"])

    def draw(name: str) -> F.Column:
        return unit_hash(F.concat(F.col("image_id").cast("string"), F.lit(f":{name}")))

    signs = F.col("collection") == "signs"
    df = df.withColumns({
        "transform": F.when(signs, "rotate").otherwise("crop"), "angle": F.when(signs, 2 * MAX_TURN * draw("a") - MAX_TURN),
        "shift_x": F.floor((2 * CROP_PAD + 1) * draw("x")), "shift_y": F.floor((2 * CROP_PAD + 1) * draw("y"))})
    return df.select("image_id", "transform", "label", img.rotate_or_crop_udf(CROP_PAD).alias("pixels"))


def image_augmentation(spark: SparkSession, root: str) -> DataFrame:
    """Training sign images plus a left-right mirror and a hashed shift of each."""
    df = valid(spark, root).where((F.col("collection") == "signs") & (F.col("split") == "train"))
    key = F.col("image_id").cast("string")
    df = df.withColumns({
        "s": (F.floor(F.lit(9) * unit_hash(F.concat(key, F.lit(":s")))) - 4).cast("int"),
        "t": (F.floor(F.lit(9) * unit_hash(F.concat(key, F.lit(":t")))) - 4).cast("int"),
        "copy": F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))})
    return df.select("image_id", "copy", "label", img.augment_udf().alias("pixels"))


IMAGE_AUGMENTATION_SQL = f"""
WITH p AS (SELECT image_id, label, height AS ih, width AS iw, channels AS nc, hex(pixels) AS hx,
             (floor(9 * {sql_unit_hash("CAST(image_id AS VARCHAR) || ':s'")}) - 4)::INT AS sx,
             (floor(9 * {sql_unit_hash("CAST(image_id AS VARCHAR) || ':t'")}) - 4)::INT AS ty
           FROM images WHERE collection = 'signs' AND split = 'train' AND {VALID_SQL}),
cp AS (SELECT *, unnest([0, 1, 2]) AS copy FROM p),
px AS (SELECT *, unnest(range(ih * iw)) AS q FROM cp),
m AS (SELECT image_id, label, copy, q,
        CASE copy WHEN 0 THEN substr(hx, 2 * q * nc + 1, 2 * nc)
                  WHEN 1 THEN substr(hx, 2 * ((q // iw) * iw + (iw - 1 - q % iw)) * nc + 1, 2 * nc)
                  ELSE CASE WHEN q // iw - ty >= 0 AND q // iw - ty < ih AND q % iw - sx >= 0 AND q % iw - sx < iw
                            THEN substr(hx, 2 * ((q // iw - ty) * iw + (q % iw - sx)) * nc + 1, 2 * nc)
                            ELSE repeat('00', nc) END END AS hb FROM px)
SELECT image_id, copy::INT AS copy, label, unhex(string_agg(hb, '' ORDER BY q)) AS pixels FROM m GROUP BY image_id, copy, label
"""


def conv_features(spark: SparkSession, root: str) -> DataFrame:
    """Convolution (Sobel, Laplacian, blur), ReLU and 2 x 2 max-pool features of all images, colours as gray."""
    return valid(spark, root).select("image_id", "split", "label", img.conv_udf(CONV_KERNELS).alias("features"))


def minibatch_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Labelled digit images shuffled afresh into batches of 64 for each of three epochs."""
    df = images(spark, root).where((F.col("collection") == "digits") & F.col("label").isNotNull())
    out = minibatches(df.select("image_id"), "image_id", EPOCHS, BATCH_SIZE)
    return out.select("image_id", F.col("epoch").cast("int"), "batch")


MINIBATCH_ASSIGNMENT_SQL = f"""
WITH r AS (SELECT image_id, e::INT AS epoch,
             {sql_unit_hash("CAST(image_id AS VARCHAR) || ':' || CAST(e AS VARCHAR)")} AS u
           FROM images, range(1, 4) t(e) WHERE collection = 'digits' AND label IS NOT NULL)
SELECT image_id, epoch, ((row_number() OVER (PARTITION BY epoch ORDER BY u, image_id) - 1) // 64)::INT AS batch FROM r
"""


# ---------------------------------------------------------------- classifiers

def digit_features(spark: SparkSession, root: str) -> DataFrame:
    df = valid(spark, root).where((F.col("collection") == "digits") & (F.octet_length("pixels") == 784))
    return df.withColumn("features", array_to_vector(img.scaled_pixels_udf()))


def fit_digit_model(train: DataFrame):
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=1e-3,
                            family="multinomial")
    return lr.fit(train)


def digit_classification(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression on scaled digit pixels; predicts every unlabelled image.

    Writes per-iteration training loss, held-out accuracy (a hashed quarter of
    labelled images) and a prediction CSV (filename, label).
    """
    out_dir = work_dir(spark, "digit_classification")
    df = digit_features(spark, root).withColumn("u", unit_hash("image_id"))
    labelled = df.where(F.col("label").isNotNull()).withColumn("y", F.col("label").cast("double")).cache()
    model = fit_digit_model(labelled.where(F.col("u") >= HOLDOUT))
    held = model.transform(labelled.where(F.col("u") < HOLDOUT))
    acc = held.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).collect()[0][0]
    final = fit_digit_model(labelled)
    history = [(i + 1, float(v)) for i, v in enumerate(final.summary.objectiveHistory)]
    write_table(spark.createDataFrame(history, "epoch int, loss double"), f"{out_dir}/training_log")
    write_metrics(spark, f"{out_dir}/metrics", {"holdout_accuracy": acc})
    test = final.transform(df.where(F.col("label").isNull()))
    pred = test.select("image_id", "path", F.col("prediction").cast("int").cast("string").alias("predicted"))
    pred = write_table(pred, f"{out_dir}/predictions")
    write_csv(pred.select(F.element_at(F.split("path", "/"), -1).alias("filename"), F.col("predicted").alias("label")),
              f"{out_dir}/predictions_csv")
    return pred.select("image_id", "predicted")


def cat_logistic_gradient_descent(spark: SparkSession, root: str) -> DataFrame:
    """Full-batch gradient descent of logistic regression on flattened training cat images.

    Each epoch is one distributed pass: every partition returns its loss,
    correct count and gradient sums for the current weights (a vector the size
    of one image), and the driver applies the update. Final weights are written.
    """
    from tablewright.operators.models import logistic_gradient_descent

    df = valid(spark, root).where((F.col("collection") == "cats") & (F.col("split") == "train"))
    data = df.select(img.scaled_pixels_udf().alias("x"), (F.col("label") == "cat").cast("double").alias("y"))
    history, w, b = logistic_gradient_descent(data, "x", "y", GD_EPOCHS, GD_RATE)
    out_dir = work_dir(spark, "cat_logistic_gradient_descent")
    weights = [(i, float(v)) for i, v in enumerate(w)] + [(-1, float(b))]
    write_table(spark.createDataFrame(weights, "index int, weight double"), f"{out_dir}/weights")
    return spark.createDataFrame(history, "epoch int, loss double, train_accuracy double")


# ---------------------------------------------------------------- principal components

CAT_BYTES = 64 * 64 * 3


def image_principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Two principal components of every cat image, fitted on the train images, with their variances.

    A component with less than 10^-9 of the total variance gives 0.
    """
    cats = images(spark, root).where(F.col("collection") == "cats").where(F.octet_length("pixels") == CAT_BYTES)
    mean, vectors, values, variance = leading_components(cats.where(F.col("split") == "train"), "pixels", k=2)
    used = [j for j, v in enumerate(values) if variance > 0 and v >= 1e-9 * variance]
    shared = spark.sparkContext.broadcast((mean, vectors[:, used] if used else np.zeros((CAT_BYTES, 0))))

    def scores(pixels: pd.Series) -> pd.Series:
        centre, components = shared.value
        return pd.Series([(np.frombuffer(v, np.uint8) / 255.0 - centre) @ components for v in pixels], dtype=object)

    found = cats.select("image_id", (F.pandas_udf(scores, "array<double>")("pixels") if used else F.array().cast("array<double>")).alias("s"))
    zero = F.lit(0.0)
    return found.select("image_id", *[F.coalesce(F.get("s", F.lit(j)), zero).alias(f"pc{j + 1}") for j in range(2)],
                        *[F.lit(float(values[j]) if j in used else 0.0).alias(f"explained_{j + 1}") for j in range(2)])
