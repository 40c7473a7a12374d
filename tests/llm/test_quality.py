"""The level of quality scores, on made-up texts."""

import random

from pyspark.sql import functions as F

from cartwheel.llm import quality


def test_scores_keep_their_level_when_labels_are_sampled(spark):
    """The texts tell nothing of their label, and six are good to one bad: new texts score the share of good ones."""
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdehilnorst", k=draw.randint(1, 8))) for _ in range(30)) for _ in range(7000)]
    rows = spark.createDataFrame([(i, t, int(i % 7 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, good int").cache()
    known, new = rows.where("doc_id < 6300"), rows.where("doc_id >= 6300")
    for calibration in (10_000, 300):
        level = quality.score(new, quality.fit(known, label="good", calibration=calibration)).agg(F.avg("score")).first()[0]
        assert abs(level - 6 / 7) < 0.06
