"""Networks that learn from a whole table at once, and the classes they give images."""

from __future__ import annotations

import numpy as np
from gradeline.plans import images, mlp
from gradeline.sources.tables import read_table

from .conftest import data_dir

WIDTHS = [4, 5, 3]


def _examples(spark, n=700):
    # made-up points around one centre per class
    rng = np.random.default_rng(8)
    y = rng.integers(0, 3, n)
    x = (rng.normal(size=(n, 4)) + 3 * np.eye(3, 4)[y]).astype(np.float32)
    return x.astype(float), y, spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y, strict=True)],
                                                     "features array<float>, label int")


def test_most_test_images_get_their_class(spark):
    root = data_dir("sf0.01")
    rows = {r["origin"]: r for r in mlp.classify_images(spark, root).collect()}
    objects = read_table(spark, root, "image_objects").filter("height = 32 and width = 32 and n_channels in (1, 3, 4)")
    pixels = {r["origin"]: (r["n_channels"], bytes(r["data"])) for r in objects.collect()}
    assert rows.keys() == pixels.keys()
    known = {r["origin"]: r for r in images.kept_images(spark, root).select("origin", "split", "label").collect()}
    assert {o for o, r in rows.items() if r["label"] is not None} == known.keys()
    tested = [rows[o]["prediction"] == r["label"] for o, r in known.items() if r["split"] == "test"]
    assert np.mean(tested) >= 0.8
    by_content = {}
    for o, r in rows.items():
        assert 0.1 <= r["p"] <= 1 and r["class_name"]
        assert by_content.setdefault(pixels[o], r["prediction"]) == r["prediction"]
